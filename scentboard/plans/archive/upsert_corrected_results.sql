SELECT comp_id,
    CASE WHEN file_name IS NULL THEN 'kept'
        WHEN bool_or(file_name IS NULL) OVER (PARTITION BY comp_id) THEN 'replaced'
        ELSE 'inserted' END AS change_kind,
    collected_at AS version_at, url, entries, total_faults
FROM (${record_versions})
WHERE comp_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY comp_id ORDER BY collected_at DESC, file_name DESC NULLS LAST, position DESC
) = 1
