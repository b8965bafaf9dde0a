SELECT file_name,
    CASE WHEN file_text IS NULL THEN 'no_text'
        WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'empty'
        WHEN json_valid(file_text) THEN 'wrong_shape'
        ELSE 'bad_syntax' END AS damage,
    coalesce(records, 0) AS whole_records
FROM (${damaged_files})
LEFT JOIN (
    SELECT file_name, count(*) AS records FROM (${leading_records}) GROUP BY file_name
) USING (file_name)
