-- One row per item of the first list of each "page" in a table of pages.
SELECT * EXCLUDE (item, line, team),
    TRY_CAST(${number_after Placering} AS BIGINT) AS placement,
    ${stripped regexp_extract_all(team, '(?s) & (.*)', 1)[1]} AS dog_call_name,
    TRY_CAST(coalesce(${number_after Totalpoäng}, ${number_after Poäng}) AS BIGINT) AS points,
    TRY_CAST(coalesce(${number_after Totalfel}, ${number_after Fel}) AS BIGINT) AS faults,
    coalesce(
        regexp_extract_all(line, 'Totaltid:[\t-\r\x85\pZ]*([\d:,]+)', 1)[1],
        regexp_extract_all(line, 'Tid:[\t-\r\x85\pZ]*([\d:,]+)', 1)[1]
    ) AS time_text,
    TRY_CAST(${number_after Startnr} AS BIGINT) AS start_number,
    ${text_after Förare} AS handler, ${text_after Hund} AS dog_full_name,
    ${text_after Ras} AS dog_breed
FROM (
    SELECT *, ${text_of item} AS line,
        list_filter(
            list_transform(
                list_transform(regexp_extract_all(item, ${element strong}), lambda b: ${text_of b}),
                lambda b: ${stripped b}
            ),
            lambda b: contains(b, '&') AND NOT contains(b, 'Placering')
                AND NOT contains(b, 'Totalpoäng')
        )[1] AS team
    FROM (
        SELECT * EXCLUDE (page, items),
            generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS item
        FROM (
            SELECT *,
                regexp_extract_all(regexp_extract(page, ${element ul}), ${element li}) AS items
            FROM $1
        )
    )
)
