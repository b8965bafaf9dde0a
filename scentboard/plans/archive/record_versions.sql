-- The stored rows and the files' records, each with its counts; a stored row has no file_name.
SELECT * EXCLUDE (all_entries), ${competition_id url} AS comp_id, len(all_entries) AS entries,
    coalesce(list_sum(list_transform(all_entries, lambda e: e.faults)), 0)::BIGINT AS total_faults
FROM (
    SELECT record_id AS position, collected_at, url, datum, klass,
        coalesce(len(resultat), 0) AS result_sets, ${all_entries} AS all_entries, ${record_state}
    FROM competitions
    UNION ALL BY NAME
    SELECT file_name, record_no AS position, written_at AS collected_at, url, datum, klass,
        coalesce(len(resultat), 0) AS result_sets, ${all_entries} AS all_entries, ${record_state}
    FROM (${file_records})
)
