SELECT record_id, set_no::INT AS set_no, entry_no::INT AS entry_no, ${search_columns}
FROM (${entries_of competitions})
