SELECT stamtavlenamn, klass, count(DISTINCT comp_id) AS competitions,
    count(DISTINCT comp_id) FILTER (poang >= 100 AND fel <= 3) AS diplomas,
    min(${date_of left(datum, 10)}) FILTER (poang >= 100 AND fel <= 3) AS first_diploma_on
FROM participants
WHERE typ_av_sok = 'total' AND comp_id IS NOT NULL AND stamtavlenamn NOT IN ('', 'Oregistrerad')
GROUP BY stamtavlenamn, klass
