WITH subpage_records AS MATERIALIZED (${new_subpage_records})
SELECT (SELECT count(*) FROM (${collected_urls})) AS existing_urls,
    (SELECT count(*) FROM (${discover_competitions})) AS listed,
    count(*) AS new_competitions, coalesce(sum(subpages), 0)::BIGINT AS subpages,
    count(*) FILTER (outcome = 'collected') AS new_results,
    round_even(10 * sum(subpages) / count(*), 0) / 10 AS avg_subpages
FROM (${competition_parse_outcomes})
