SELECT month_start, field, count(*) AS entries,
    count(*) FILTER (value IS NULL OR value = '') AS missing, missing / entries AS missing_share
FROM (
    SELECT date_trunc('month', make_timestamp(epoch_us(collected_at)))::DATE AS month_start,
        unnest(['placement', 'dog_call_name', 'points', 'faults', 'time_text', 'start_number',
            'handler', 'dog_full_name', 'dog_breed']) AS field,
        to_json(entry) ->> field AS value
    FROM (${entries_of competitions})
)
GROUP BY month_start, field
