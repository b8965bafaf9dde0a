-- Each sub-page with its record's type, its page if that is good, and the search type that an
-- earlier total page has settled.
SELECT *,
    arg_min(heading, page_no) FILTER (last_word = 'total' AND heading <> 'total') OVER (
        PARTITION BY record_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS settled
FROM (
    SELECT record_id, typ, page_no::INT AS page_no, subpage.url, subpage.page_type, page,
        (${words subpage.page_type})[-1] AS last_word,
        regexp_extract_all(page, ${element h2})[-1] AS last_h2,
        ${text_of last_h2} AS heading_text, (${words heading_text})[-1] AS heading
    FROM (
        SELECT record_id, unnest(subpages) AS subpage, generate_subscripts(subpages, 1) AS page_no
        FROM subpage_records
    )
    JOIN (${listing_metadata}) USING (record_id)
    LEFT JOIN (${good_pages result_pages}) AS good ON good.url = subpage.url
)
