SELECT DISTINCT fetch_id, list_year, list_type,
    CASE WHEN http_status IS NULL OR http_status >= 400 OR response_text IS NULL THEN 'failed'
        WHEN NOT json_valid(response_text) THEN 'bad_json'
        WHEN json_type(response_text, '$.body') = 'VARCHAR' THEN 'ok'
        ELSE 'no_body' END AS outcome,
    CASE WHEN outcome = 'ok' THEN response_text ->> '$.body' END AS body
FROM listing_responses
