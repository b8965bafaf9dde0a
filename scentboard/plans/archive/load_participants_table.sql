WITH records AS (${file_records})
SELECT file_name, record_no::INT AS record_no, set_no::INT AS set_no, entry_no::INT AS entry_no,
    ${search_columns}
FROM (${entries_of records})
