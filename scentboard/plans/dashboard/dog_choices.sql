SELECT row_number() OVER (ORDER BY min(search_id)) AS choice_no, stamtavlenamn, count(*) AS searches
FROM participants
WHERE typ_av_sok = 'total'
GROUP BY stamtavlenamn
