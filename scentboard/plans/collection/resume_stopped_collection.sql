SELECT * FROM (${collected_entries})
WHERE record_id NOT IN (
    SELECT record_id
    FROM subpage_records JOIN (${collected_urls}) ON comp_id = ${competition_id main_url}
)
