WITH latest AS (
    SELECT * FROM competitions
    QUALIFY url IS NULL OR row_number() OVER (
        PARTITION BY coalesce(${competition_id url}, url) ORDER BY collected_at DESC, record_id DESC
    ) = 1
), taken AS MATERIALIZED (
    SELECT record_id, set_no::INT AS set_no, coalesce(klass, '') AS klass, result_set.sok,
        entry.points, nullif(nullif(entry.dog_full_name, ''), 'Oregistrerad') AS dog
    FROM (${entries_of latest})
    WHERE entry.points IS NOT NULL
        AND result_set.sok IN ('Behållare', 'Inomhus', 'Utomhus', 'Fordon')
), judged AS (
    SELECT *, (
        SELECT avg(other.points) FROM taken AS other
        WHERE other.dog = own.dog AND other.klass = own.klass AND other.sok = own.sok
            AND other.record_id <> own.record_id
    ) AS usual
    FROM taken AS own
)
SELECT record_id, set_no, klass, sok, count(*) AS entries,
    avg((points >= 25)::INT) AS full_score_share, count(usual) AS compared,
    avg(points) FILTER (usual IS NOT NULL) AS compared_points, avg(usual) AS usual_points
FROM judged
GROUP BY ALL
