WITH subpage_records AS MATERIALIZED (${new_subpage_records})
SELECT * EXCLUDE (record_id) FROM (${collected_entries})
