SELECT file_name AS salvaged_from, record_no::INT AS record_no,
    url, datum, plats, typ, klass, arrangor, anordnare,
    len(all_entries) AS entries,
    coalesce(list_sum(list_transform(all_entries, lambda e: e.points)), 0)::BIGINT AS total_points
FROM (
    SELECT *, coalesce(${competition_id url}, url) AS merge_key, ${all_entries} AS all_entries
    FROM (${leading_records})
    WHERE url IS NOT NULL
)
WHERE merge_key NOT IN (SELECT coalesce(comp_id, url) FROM (${collected_urls}))
QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY written_at, file_name, record_no) = 1
