WITH searches AS (${flatten_competitions}), dog AS (
    SELECT * FROM searches WHERE stamtavlenamn = 'Oregistrerad'
)
SELECT 'size' AS section, 'competitions' AS item, count(*) AS n, NULL::DOUBLE AS mean
FROM competitions
UNION ALL SELECT 'size', 'searches', count(*), NULL FROM searches
UNION ALL (
    SELECT 'preview',
        concat_ws('|', coalesce(datum, 'N/A'), coalesce(plats, 'N/A'), coalesce(typ, 'N/A'),
            coalesce(klass, 'N/A')),
        coalesce(len(resultat), 0), NULL
    FROM competitions ORDER BY record_id LIMIT 1
)
UNION ALL SELECT 'sok', typ_av_sok, count(*), NULL FROM searches GROUP BY typ_av_sok
UNION ALL SELECT 'typ', typ, count(*), NULL FROM searches GROUP BY typ
UNION ALL SELECT 'klass', klass, count(*), NULL FROM searches GROUP BY klass
UNION ALL SELECT 'distinct', 'dogs', count(DISTINCT stamtavlenamn), NULL FROM searches
UNION ALL SELECT 'distinct', 'handlers', count(DISTINCT forare), NULL FROM searches
UNION ALL SELECT 'distinct', 'places', count(DISTINCT plats), NULL FROM searches
UNION ALL SELECT 'distinct', 'organisers', count(DISTINCT arrangor), NULL FROM searches
UNION ALL
SELECT 'dog', typ_av_sok, count(record_id), round_even(10 * sum(poang) / count(poang), 0) / 10
FROM (VALUES ('Inomhus'), ('Fordon'), ('Behållare')) AS reported (typ_av_sok)
LEFT JOIN dog USING (typ_av_sok)
WHERE EXISTS (FROM dog)
GROUP BY typ_av_sok
