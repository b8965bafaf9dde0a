WITH searches AS (
    SELECT *, year(held_on)::INT AS season FROM (${dated_searches})
), histories AS (
    SELECT arrangor, forare, list(DISTINCT season) AS seasons
    FROM searches WHERE forare <> '' GROUP BY ALL
)
SELECT arrangor, season, count(*) AS searches, count(DISTINCT comp_id) AS competitions,
    count(DISTINCT forare) FILTER (forare <> '') AS handlers,
    count(DISTINCT forare) FILTER (list_min(seasons) = season) AS new_handlers,
    count(DISTINCT forare) FILTER (list_contains(seasons, season - 1)) AS returning_handlers
FROM searches LEFT JOIN histories USING (arrangor, forare)
GROUP BY arrangor, season
