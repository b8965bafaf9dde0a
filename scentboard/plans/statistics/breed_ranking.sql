SELECT typ_av_sok, lower(hundras) AS breed, count(*) AS searches,
    count(DISTINCT stamtavlenamn) AS dogs, sum(poang) / count(*) AS avg_points,
    rank() OVER (PARTITION BY typ_av_sok ORDER BY avg_points DESC)::INT AS rank_no
FROM participants
WHERE poang IS NOT NULL AND hundras <> ''
GROUP BY typ_av_sok, breed
HAVING searches >= 10
