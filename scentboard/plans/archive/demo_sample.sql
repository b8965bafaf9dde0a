SELECT row_number() OVER (ORDER BY sha256(url))::INT AS sample_no, *
FROM (
    SELECT record_id, url, datum, klass, len(${all_entries}) AS entries
    FROM competitions
    WHERE url IS NOT NULL AND entries > 0
    QUALIFY record_id = min(record_id) OVER (PARTITION BY url)
)
QUALIFY sample_no <= 50
