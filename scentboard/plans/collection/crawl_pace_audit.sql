WITH fetches AS (
    SELECT 'listing' AS page_kind, fetch_id, fetched_at, 2000000 AS delay FROM listing_responses
    UNION SELECT 'competition', fetch_id, fetched_at, 2000000 FROM competition_pages
    UNION SELECT 'result', fetch_id, fetched_at, 500000 FROM result_pages
), silences AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (ORDER BY fetched_at)) AS silence
    FROM fetches
), crawls AS (
    SELECT *, max(fetched_at) FILTER (silence IS NULL OR silence > 1800000000)
        OVER (ORDER BY fetched_at) AS crawl_start
    FROM silences
), gaps AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY crawl_start) AS crawl_end,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER of_kind) AS gap
    FROM crawls
    WINDOW of_kind AS (PARTITION BY crawl_start, page_kind ORDER BY fetched_at)
)
SELECT crawl_start, page_kind, crawl_end, count(*) AS fetches,
    count(*) FILTER (gap < delay) AS too_soon, median(gap) / 1000000 AS median_gap_seconds
FROM gaps
GROUP BY ALL
