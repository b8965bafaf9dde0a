WITH salvaged AS (${salvaged_bodies}), diagnosed AS (
    SELECT DISTINCT fetch_id, list_year, list_type, fetched_at,
        CASE WHEN outcome = 'ok' THEN NULL
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 500 THEN 'server_error'
            WHEN http_status >= 400 THEN 'refused'
            WHEN regexp_full_match(coalesce(response_text, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN regexp_matches(response_text, '^[ \t\r\n]*<') THEN 'markup'
            ELSE outcome END AS cause
    FROM listing_responses JOIN (${listing_response_audit}) USING (fetch_id, list_year, list_type)
    WHERE list_year BETWEEN 2020 AND 2025 AND list_type = 'alla'
), followed AS (
    SELECT *,
        min(struct_pack(fetched_at, fetch_id)) FILTER (cause IS NULL) OVER (
            PARTITION BY list_year, list_type ORDER BY fetched_at DESC, fetch_id DESC
        ) AS next_sound
    FROM diagnosed
)
SELECT list_year, list_type, min(fetched_at) AS began_at, max(fetched_at) AS last_failed_at,
    any_value(next_sound.fetched_at) AS ended_at, count(*) AS failures,
    string_agg(DISTINCT cause, ', ' ORDER BY cause) AS causes,
    coalesce(sum(links), 0)::BIGINT AS salvageable_links
FROM followed
LEFT JOIN (
    SELECT fetch_id, count(*) AS links FROM (${links_in salvaged}) GROUP BY fetch_id
) USING (fetch_id)
WHERE cause IS NOT NULL
GROUP BY list_year, list_type, next_sound
