SELECT year(held_on)::INT AS season, klass, forare, count(*) AS starts,
    count(*) FILTER (placering = 1) AS wins, count(*) FILTER (placering BETWEEN 1 AND 3) AS podiums,
    coalesce(sum(poang), 0)::BIGINT AS total_points,
    rank() OVER (PARTITION BY season, klass ORDER BY total_points DESC) AS rank_no
FROM (SELECT DISTINCT * EXCLUDE (search_id, collected_at) FROM (${dated_searches}))
WHERE typ_av_sok = 'total' AND forare <> ''
GROUP BY season, klass, forare
