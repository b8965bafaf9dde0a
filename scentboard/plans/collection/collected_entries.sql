-- The competitions that the sub-page records give, one row per entry, empty set or empty record.
WITH pages AS (${visited_pages}), result_sets AS (
    SELECT record_id, url AS page_url,
        row_number() OVER (PARTITION BY record_id ORDER BY page_no)::INT AS set_no,
        coalesce(tem.sok, tsm.sok) AS sok,
        CASE WHEN last_word = 'total' THEN panel ELSE judge END AS domare
    FROM pages
    LEFT JOIN (${tem_search_types}) AS tem USING (record_id, page_no)
    LEFT JOIN (${tsm_search_types}) AS tsm USING (record_id, page_no)
    LEFT JOIN (${search_page_judges}) USING (url)
    LEFT JOIN (
        SELECT url, string_agg(judge, ', ' ORDER BY judge_no) AS panel
        FROM (${total_page_judges}) GROUP BY url
    ) USING (url)
    WHERE regexp_matches(page, ${element ul})
)
SELECT record_id, first_page.url, datum, plats, typ, klass, arrangor, anordnare,
    set_no, sok, domare, entries.* EXCLUDE (url)
FROM (${competition_parse_outcomes})
JOIN (${listing_metadata}) USING (record_id)
JOIN (SELECT record_id, url FROM pages WHERE page_no = 1) AS first_page USING (record_id)
LEFT JOIN result_sets USING (record_id)
LEFT JOIN (${page_participants}) AS entries ON entries.url = page_url
WHERE outcome = 'collected'
