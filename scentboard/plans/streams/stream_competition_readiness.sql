SELECT record_id, count(*) AS expected, count(arrived_at) AS arrived,
    CASE WHEN arrived = expected THEN max(arrived_at) END AS ready_at
FROM (SELECT DISTINCT record_id, unnest(subpages).url AS url FROM subpage_records)
LEFT JOIN (
    SELECT url, min(fetched_at) AS arrived_at
    FROM result_pages WHERE http_status < 400 AND html IS NOT NULL GROUP BY url
) USING (url)
WHERE url IS NOT NULL
GROUP BY record_id
