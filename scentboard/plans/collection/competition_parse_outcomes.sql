SELECT record_id,
    CASE WHEN subpages = 0 THEN 'no_subpages' WHEN failed_pages > 0 THEN 'page_failed'
        WHEN unparsable > 0 THEN 'unparsable' ELSE 'collected' END AS outcome,
    subpages, failed_pages, CASE WHEN outcome = 'collected' THEN lists END AS result_sets
FROM (
    SELECT record_id, count(page_no) AS subpages,
        count(page_no) FILTER (page IS NULL) AS failed_pages,
        count(page_no) FILTER (
            last_word IS NULL
            OR typ = 'TEM' AND last_word = 'total' AND settled IS NULL
                AND last_h2 IS NOT NULL AND heading IS NULL
        ) AS unparsable,
        count(page_no) FILTER (regexp_matches(page, ${element ul})) AS lists
    FROM (SELECT record_id FROM subpage_records) LEFT JOIN (${visited_pages}) USING (record_id)
    GROUP BY record_id
)
