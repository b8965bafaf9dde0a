WITH held AS MATERIALIZED (
    SELECT DISTINCT file_name, written_at, coalesce(${competition_id url}, url) AS merge_key
    FROM (${file_records})
    WHERE url IS NOT NULL
), shares AS (
    SELECT file_name, count(*) AS competitions,
        count(*) FILTER (holder_no = 1) AS first_here, count(*) FILTER (holders = 1) AS only_here
    FROM (
        SELECT file_name, count(*) OVER (PARTITION BY merge_key) AS holders,
            row_number() OVER (PARTITION BY merge_key ORDER BY written_at, file_name) AS holder_no
        FROM held
    )
    GROUP BY file_name
), salvaged AS (
    SELECT salvaged_from AS file_name, count(*) AS to_salvage
    FROM (${salvage_result_files})
    GROUP BY salvaged_from
)
SELECT file_name AS source, written_at, outcome, coalesce(records, 0) AS records,
    coalesce(shares.competitions, 0) AS competitions, coalesce(first_here, 0) AS first_here,
    coalesce(only_here, 0) AS only_here, coalesce(to_salvage, 0) AS to_salvage
FROM (${result_file_audit})
JOIN result_files USING (file_name)
LEFT JOIN shares USING (file_name)
LEFT JOIN salvaged USING (file_name)
WHERE outcome <> 'ignored'
