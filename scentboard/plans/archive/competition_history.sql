WITH winners AS (
    SELECT * FROM (${record_versions})
    WHERE comp_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY comp_id, collected_at ORDER BY file_name DESC NULLS LAST, position DESC
    ) = 1
), compared AS (
    SELECT *, details <> lag(details) OVER in_time AS new_details,
        results <> lag(results) OVER in_time AS new_results
    FROM winners
    WINDOW in_time AS (PARTITION BY comp_id ORDER BY collected_at)
)
SELECT comp_id, (row_number() OVER in_time)::INT AS version_no, collected_at AS valid_from,
    lead(collected_at) OVER in_time AS valid_to,
    CASE WHEN new_details AND new_results THEN 'both' WHEN new_details THEN 'details'
        WHEN new_results THEN 'results' ELSE 'first' END AS changed,
    entries, total_faults
FROM compared
WHERE (new_details OR new_results) IS NOT FALSE
WINDOW in_time AS (PARTITION BY comp_id ORDER BY collected_at)
