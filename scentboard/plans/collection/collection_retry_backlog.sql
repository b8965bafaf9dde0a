WITH subpage_records AS MATERIALIZED (${new_subpage_records})
SELECT main_url,
    CASE WHEN fetched.url IS NULL THEN 'not_fetched' WHEN failed THEN 'fetch_failed'
        ELSE outcome END AS reason,
    count(*) AS listings, max(outcomes.subpages) AS subpages
FROM subpage_records
JOIN (${competition_parse_outcomes}) AS outcomes USING (record_id)
LEFT JOIN (SELECT DISTINCT url FROM competition_pages) AS fetched ON fetched.url = main_url
WHERE outcome <> 'collected'
GROUP BY ALL
