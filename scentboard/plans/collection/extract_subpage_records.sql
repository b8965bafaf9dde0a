SELECT fetch_id, link_no, coalesce(page_no, 0) AS page_no, links.url AS main_url,
    link_text AS original_text, list_year, list_type, good.url IS NULL AS failed,
    buttons.url, page_type, button_id, onclick
FROM (${find_new_competitions}) AS links
LEFT JOIN (${good_pages competition_pages}) AS good ON good.url = links.url
LEFT JOIN (${subpage_buttons}) AS buttons ON buttons.main_url = links.url
