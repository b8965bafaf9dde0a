SELECT comp_id, fetched_at AS first_listed_at, url, link_text,
    count(*) OVER (PARTITION BY comp_id) AS listings
FROM (${find_new_competitions})
JOIN (SELECT DISTINCT fetch_id, fetched_at FROM listing_responses) USING (fetch_id)
WHERE comp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comp_id ORDER BY fetched_at, fetch_id, link_no) = 1
