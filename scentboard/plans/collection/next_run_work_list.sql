SELECT fetch_id, link_no, comp_id, url
FROM (${find_new_competitions})
ANTI JOIN (SELECT ${competition_id url} AS comp_id FROM (${collect_new_results})) USING (comp_id)
