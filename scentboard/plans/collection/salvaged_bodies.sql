-- The listing responses with bad JSON, with as much of their body as ends with a whole link.
WITH closed AS (
    SELECT DISTINCT fetch_id, list_year, list_type,
        regexp_extract(
            response_text,
            '(?s)^(?:[^"]|"(?:[^"\\]|\\.)*")*?"body"\s*:\s*"(?i:[^"\\\x00-\x1F]|\\["\\/bfnrt]'
            || '|\\ud[89ab]\w\w\\ud[c-f]\w\w|\\u(?:[0-9a-cef]\w|d[0-7])\w\w)*'
        ) || '"}' AS envelope
    FROM listing_responses
    WHERE http_status < 400 AND NOT json_valid(response_text)
)
SELECT *,
    CASE WHEN json_valid(envelope)
        THEN regexp_extract(envelope ->> '$.body', '(?is)^.*</a\s*>') END AS body
FROM closed
