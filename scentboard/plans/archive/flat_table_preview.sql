SELECT row_number() OVER (ORDER BY record_id, set_no, entry_no)::INT AS row_no,
    count(*) OVER () AS table_rows, 17 AS table_columns, * EXCLUDE (record_id, set_no, entry_no)
FROM (${flatten_competitions})
QUALIFY row_no <= 5
