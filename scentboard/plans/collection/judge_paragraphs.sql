-- Each good page of a single search with the text of its first plain paragraph on the judge.
SELECT DISTINCT url,
    list_filter(
        list_transform(
            list_filter(
                regexp_extract_all(page, ${element p}),
                lambda p: regexp_full_match(p, '(<[^/>][^>]*>)+[^<]+(</[^>]*>)+')
                    AND len(string_split(p, '<')) = 2 * len(string_split(p, '</')) - 1
            ),
            lambda p: ${text_of p}
        ),
        lambda p: contains(p, 'Domare')
    )[1] AS paragraph
FROM (${visited_pages})
WHERE last_word <> 'total' AND page IS NOT NULL
