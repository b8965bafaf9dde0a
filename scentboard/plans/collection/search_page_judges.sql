SELECT url, coalesce(${stripped name}, 'okänd') AS judge
FROM (
    SELECT url, regexp_extract_all(paragraph, 'Domare[^:]*:[\t-\r\x85\pZ]*([^\n]*)', 1)[1] AS name
    FROM (${judge_paragraphs})
)
