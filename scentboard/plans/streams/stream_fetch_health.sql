SELECT page_kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS fetches, count(*) FILTER (http_status IS NULL) AS no_answer,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (http_status = 429) AS throttled,
    (no_answer + http_errors) / fetches AS failure_share
FROM (
    SELECT 'listing' AS page_kind, fetch_id, fetched_at, http_status FROM listing_responses
    UNION SELECT 'competition', fetch_id, fetched_at, http_status FROM competition_pages
    UNION SELECT 'result', fetch_id, fetched_at, http_status FROM result_pages
)
GROUP BY page_kind, hour_start
