SELECT url, fetch_id, fetched_at, http_status,
    coalesce(http_status < 400 AND html IS NOT NULL, false) AS good, strlen(html) AS html_bytes
FROM result_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
