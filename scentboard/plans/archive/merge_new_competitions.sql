SELECT coalesce(comp_id, url) AS merge_key, coalesce(file_name, 'archive') AS origin,
    url, datum, klass, collected_at, result_sets, entries
FROM (${record_versions})
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY merge_key ORDER BY file_name IS NOT NULL, collected_at, file_name, position
) = 1
