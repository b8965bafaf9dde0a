SELECT fetch_id, link_no, comp_id, url, link_text, list_year, list_type
FROM (SELECT *, ${competition_id url} AS comp_id FROM (${discover_competitions}))
ANTI JOIN (${collected_urls}) USING (comp_id)
