WITH firsts AS (
    SELECT record_id, coalesce(entry.handler, '') AS handler,
        coalesce(entry.dog_full_name, '') AS dog_full_name,
        coalesce(entry.dog_call_name, '') AS dog_call_name, datum, typ, klass, set_no, entry,
        coalesce(result_set.sok, '') AS sok
    FROM (${entries_of competitions})
    WHERE handler || dog_full_name || dog_call_name <> ''
    QUALIFY entry_no
        = min(entry_no) OVER (PARTITION BY record_id, set_no, handler, dog_full_name, dog_call_name)
), teams AS (
    SELECT record_id, handler, dog_full_name, dog_call_name, datum, typ, klass,
        first(entry ORDER BY set_no) FILTER (sok = 'total') AS total,
        count(*) FILTER (sok <> 'total') AS searches,
        count(*) FILTER (sok <> 'total' AND entry.points >= 25) AS full_scores,
        sum(entry.points) FILTER (sok = 'Behållare')::BIGINT AS behallare,
        sum(entry.points) FILTER (sok = 'Inomhus')::BIGINT AS inomhus,
        sum(entry.points) FILTER (sok = 'Utomhus')::BIGINT AS utomhus,
        sum(entry.points) FILTER (sok = 'Fordon')::BIGINT AS fordon
    FROM firsts
    GROUP BY ALL
)
SELECT record_id, handler, dog_full_name, dog_call_name, datum, typ, klass,
    total.placement AS placement, total.points AS total_points, total.faults AS total_faults,
    ${seconds_of total.time_text} AS total_seconds,
    searches, full_scores, behallare, inomhus, utomhus, fordon
FROM teams
