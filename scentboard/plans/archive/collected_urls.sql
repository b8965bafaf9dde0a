SELECT url, ${competition_id url} AS comp_id, count(*) AS copies,
    min(written_at) AS first_written_at
FROM (${file_records})
WHERE url IS NOT NULL
GROUP BY url
