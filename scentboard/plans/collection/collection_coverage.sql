WITH sightings AS (
    SELECT ${competition_id url} AS comp_id, 'listing' AS place, list_year
    FROM (${discover_competitions})
    UNION ALL BY NAME
    SELECT ${competition_id main_url} AS comp_id, 'waiting' AS place, list_year FROM subpage_records
    UNION ALL BY NAME
    SELECT comp_id, if(file_name IS NULL, 'archive', 'file') AS place, entries AS size
    FROM (${record_versions})
)
SELECT comp_id,
    CASE WHEN max(size) FILTER (place = 'archive') > 0 THEN 'archived'
        WHEN max(size) FILTER (place = 'file') > 0 THEN 'file_only'
        WHEN bool_or(place IN ('archive', 'file')) THEN 'saved_empty'
        WHEN bool_or(place = 'waiting') THEN 'stopped'
        ELSE 'listed_only' END AS stage,
    min(list_year) AS list_year, count(*) FILTER (place = 'listing') AS listings,
    count(*) FILTER (place IN ('archive', 'file')) AS copies, max(size) AS entries
FROM sightings
WHERE comp_id IS NOT NULL
GROUP BY comp_id
