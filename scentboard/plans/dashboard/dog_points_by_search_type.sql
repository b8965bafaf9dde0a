SELECT stamtavlenamn, typ_av_sok, avg(poang) AS avg_points,
    sum(count(*)) OVER (PARTITION BY stamtavlenamn)::BIGINT AS dog_searches
FROM participants
WHERE typ = 'TSM' AND stamtavlenamn <> '' AND stamtavlenamn IN (
    SELECT stamtavlenamn FROM participants WHERE typ = 'TSM' AND typ_av_sok = 'total'
)
GROUP BY stamtavlenamn, typ_av_sok
