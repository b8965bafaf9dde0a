WITH good AS (
    SELECT DISTINCT * FROM result_pages WHERE http_status < 400 AND html IS NOT NULL
), versions AS (
    SELECT url, ${visible html} AS page,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS version_no,
        count(*) OVER (PARTITION BY url) AS version_count
    FROM good
), entries AS (
    SELECT * FROM (${parsed_entries versions})
    WHERE start_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, version_no, start_number ORDER BY entry_no) = 1
)
SELECT url, start_number,
    CASE WHEN a.entry_no IS NULL THEN 'added' WHEN z.entry_no IS NULL THEN 'removed'
        WHEN a.placement IS DISTINCT FROM z.placement OR a.points IS DISTINCT FROM z.points
            OR a.faults IS DISTINCT FROM z.faults OR a.time_text IS DISTINCT FROM z.time_text
        THEN 'changed' END AS change_kind,
    a.points AS old_points, z.points AS new_points, a.faults AS old_faults, z.faults AS new_faults
FROM (FROM entries WHERE version_no = 1) AS a
FULL JOIN (FROM entries WHERE version_no = version_count) AS z USING (url, start_number)
WHERE change_kind IS NOT NULL
