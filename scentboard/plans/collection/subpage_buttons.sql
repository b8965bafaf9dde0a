WITH elements AS (
    SELECT url AS main_url, unnest(found) AS element, generate_subscripts(found, 1) AS position
    FROM (
        SELECT url, regexp_extract_all(page, ${element button}) AS found
        FROM (${good_pages competition_pages})
    )
), buttons AS (
    SELECT *, ${text_of element} AS caption, ${attribute id} AS id, ${attribute onclick} AS onclick
    FROM elements
)
SELECT main_url, row_number() OVER (PARTITION BY main_url ORDER BY position)::INT AS page_no,
    CASE WHEN starts_with(target, 'http') THEN target
        WHEN starts_with(target, '/') THEN 'https://hundsok.example' || target
        ELSE 'https://hundsok.example/' || target END AS url,
    ${stripped caption} AS page_type, coalesce(id, '') AS button_id, onclick
FROM (SELECT *, regexp_extract(onclick, 'location=''([^'']+)''', 1) AS target FROM buttons)
WHERE contains(caption, 'Visa') AND target <> ''
