-- The competition links in a table of listing responses with their bodies.
WITH anchors AS (
    SELECT fetch_id, list_year, list_type,
        unnest(elements) AS element, generate_subscripts(elements, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(${visible body}, ${element a}) AS elements
        FROM $1
        WHERE list_year BETWEEN 2020 AND 2025 AND list_type = 'alla'
    )
), links AS (
    SELECT *, ${attribute href} AS href,
        list_transform(
            list_transform(regexp_split_to_array(element, ${any_tag}), lambda raw: ${decoded raw}),
            lambda node: ${stripped node}
        ) AS nodes
    FROM anchors
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY position)::INT AS link_no,
    CASE WHEN starts_with(href, '?') THEN 'https://hundsok.example/' || href ELSE href END AS url,
    coalesce(array_to_string(list_filter(nodes, lambda node: node <> ''), ' '), '') AS link_text,
    list_year, list_type
FROM links
WHERE contains(lower(href), 'page=') OR contains(lower(href), 'tavling')
