SELECT record_id, page_no, page_type,
    CASE stem WHEN 'Behållar' THEN 'Behållare' WHEN 'Fordons' THEN 'Fordon'
        ELSE nullif(stem, '') END AS sok
FROM (SELECT *, regexp_replace(last_word, 'sök$', '') AS stem FROM (${visited_pages}))
WHERE typ = 'TSM'
