WITH scored AS (
    SELECT record_id, set_no, coalesce(result_set.sok, '') AS sok, result_set.domare,
        entry.points, entry.faults,
        avg(entry.points) OVER (PARTITION BY coalesce(klass, ''), sok) AS norm
    FROM (${entries_of competitions})
    WHERE entry.points IS NOT NULL
)
SELECT judge, sok, count(DISTINCT (record_id, set_no)) AS result_sets, count(*) AS entries,
    avg(points) AS avg_points, avg(norm) AS norm_points, avg(faults) AS avg_faults
FROM (SELECT *, unnest(list_distinct(domare)) AS judge FROM scored)
WHERE judge NOT IN ('', 'okänd')
GROUP BY judge, sok
HAVING entries >= 10
