-- The new links in the form of the table subpage_records.
SELECT row_number() OVER (ORDER BY fetch_id, link_no) AS record_id, main_url, original_text, failed,
    coalesce(
        list(struct_pack(url, page_type) ORDER BY page_no) FILTER (page_no > 0), []
    ) AS subpages
FROM (${extract_subpage_records})
GROUP BY fetch_id, link_no, main_url, original_text, failed
