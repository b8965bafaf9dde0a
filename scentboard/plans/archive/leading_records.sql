-- The records of every start of a damaged file that a closing bracket makes readable.
WITH damaged AS (${damaged_files}), tokens AS (
    SELECT file_name, unnest(all_tokens) AS token, generate_subscripts(all_tokens, 1) AS token_no
    FROM (
        SELECT *, regexp_extract_all(file_text, '(?s)"(?:[^"\\]|\\.)*"|[^"\[\]{}]+|.') AS all_tokens
        FROM damaged
    )
), record_ends AS (
    SELECT file_name, (sum(length(token)) OVER so_far)::BIGINT AS record_end
    FROM tokens
    WINDOW so_far AS (PARTITION BY file_name ORDER BY token_no)
    QUALIFY token = '}'
        AND sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER so_far = 1
), closed AS MATERIALIZED (
    SELECT file_name, written_at, left(file_text, record_end) || ']' AS file_text
    FROM damaged JOIN record_ends USING (file_name)
)
SELECT DISTINCT ON (file_name, record_no) *
FROM (WITH result_files AS (SELECT * FROM closed) SELECT * FROM (${file_records}))
