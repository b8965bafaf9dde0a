SELECT stamtavlenamn, typ_av_sok, round_even(10 * sum(poang) / count(poang), 0) / 10 AS avg_points,
    count(search_id) AS searches
FROM (
    SELECT stamtavlenamn, unnest(['Inomhus', 'Fordon', 'Behållare']) AS typ_av_sok
    FROM (SELECT DISTINCT stamtavlenamn FROM participants)
)
LEFT JOIN participants USING (stamtavlenamn, typ_av_sok)
GROUP BY stamtavlenamn, typ_av_sok
