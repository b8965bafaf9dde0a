SELECT row_number() OVER (ORDER BY sum(poang) / count(*) DESC, stamtavlenamn)::INT AS rank_no,
    stamtavlenamn, sum(poang) / count(*) AS avg_points, count(*) AS searches
FROM participants
WHERE typ_av_sok = 'total' AND poang IS NOT NULL
GROUP BY stamtavlenamn
HAVING searches >= 10
QUALIFY rank_no <= 10
