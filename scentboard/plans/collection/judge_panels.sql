-- Each good total page with the text of its block of judges, and the names that can be read in it.
WITH pages AS (
    SELECT DISTINCT url, regexp_extract_all(page, ${element div}) AS divs
    FROM (${visited_pages})
    WHERE last_word = 'total' AND page IS NOT NULL
), elements AS (
    SELECT url, unnest(divs) AS element, generate_subscripts(divs, 1) AS position FROM pages
), blocks AS (
    SELECT url, arg_min(${text_of element}, position) AS block
    FROM (SELECT *, ${attribute class} AS classes FROM elements)
    WHERE list_contains(${words classes}, 'domardiv')
    GROUP BY url
)
SELECT url, block, ${words block} AS w,
    CASE WHEN len(w) IN (4, 8, 9, 12, 13)
        THEN list_transform(range(len(w) // 4), lambda i: w[4 * i + 3] || ' ' || w[4 * i + 4])
        ELSE list_transform(
            list_filter(
                regexp_split_to_array(block, '(?i)Domare[\s\pZ]*\d*[\s\pZ]*:')[2:],
                lambda name: regexp_full_match(name, '(?i)[\s\pZ]*[A-ZÅÄÖ][\pL\pN_\s\pZ-]+')
            ),
            lambda name: ${stripped name}
        ) END AS names
FROM pages LEFT JOIN blocks USING (url)
