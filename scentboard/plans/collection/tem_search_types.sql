SELECT record_id, page_no,
    coalesce(settled, CASE WHEN last_word = 'total' THEN 'total' END) AS sok
FROM (${visited_pages})
WHERE typ = 'TEM'
