-- The visible markup of each url in a log of fetches whose current fetch is good.
SELECT url, ${visible html} AS page
FROM (
    SELECT * FROM $1
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
WHERE http_status < 400 AND html IS NOT NULL
