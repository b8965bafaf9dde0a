WITH checkable AS (
    SELECT record_id, resultat, len(resultat) AS set_count
    FROM competitions
    WHERE len(resultat) > 1 AND len(list_filter(resultat, lambda s: s.sok = 'total')) = 1
), measures AS (
    SELECT record_id, set_count, set_no, entry.start_number, entry.dog_full_name,
        result_set.sok IS NOT DISTINCT FROM 'total' AS is_total,
        unnest(['points', 'faults']) AS measure, unnest([entry.points, entry.faults]) AS amount
    FROM (${entries_of checkable})
)
SELECT record_id, start_number, measure, max(dog_full_name) FILTER (is_total) AS dog_full_name,
    max(amount) FILTER (is_total) AS published, sum(amount) FILTER (NOT is_total)::BIGINT AS summed
FROM measures
WHERE start_number IS NOT NULL
GROUP BY record_id, set_count, start_number, measure
HAVING count(*) = set_count AND count(DISTINCT set_no) = set_count AND count(amount) = set_count
    AND published <> summed
