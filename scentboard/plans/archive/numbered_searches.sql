SELECT row_number() OVER (ORDER BY collected_at, record_id, set_no, entry_no) AS search_id,
    TRY_CAST(regexp_extract(${competition_id url}, '^\d+$') AS BIGINT) AS comp_id,
    ${search_columns}, collected_at
FROM (${entries_of competitions})
