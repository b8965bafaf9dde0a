-- Each candidate record is a list of searches; "step" says where it comes from.
WITH nested AS (
    SELECT 0 AS step, collected_at, '' AS file_name, record_id, url, ${scores_of} AS scores
    FROM competitions
    UNION ALL
    SELECT 1, written_at, file_name, record_no, url, ${scores_of} FROM (${file_records})
), parsed AS (
    SELECT 2 AS step, * FROM (${resume_stopped_collection})
    UNION ALL
    SELECT 3, * FROM (
        WITH subpage_records AS MATERIALIZED (${new_subpage_records})
        SELECT * FROM (${collected_entries})
    )
), candidates AS (
    SELECT * FROM nested
    UNION ALL BY NAME
    SELECT step, record_id, url,
        list({'dog': dog_full_name, 'sok': sok, 'points': points}) FILTER (entry_no > 0) AS scores
    FROM parsed
    GROUP BY step, record_id, url
), winners AS (
    SELECT step >= 2 AS is_new, scores FROM candidates
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(${competition_id url}, url)
        ORDER BY step, collected_at, file_name, record_id
    ) = 1
), dogs AS (
    SELECT coalesce(score.dog, '') AS stamtavlenamn, coalesce(score.sok, '') AS typ_av_sok,
        count(*) AS searches, count(*) FILTER (is_new) AS new_searches,
        avg(score.points) AS avg_points,
        CASE WHEN count(score.points) >= 10 THEN avg_points END AS ranked_now,
        CASE WHEN count(score.points) FILTER (NOT is_new) >= 10
            THEN avg(score.points) FILTER (NOT is_new) END AS ranked_before
    FROM (SELECT is_new, unnest(scores) AS score FROM winners)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (ranked_now, ranked_before),
    ${rank_by ranked_now} AS rank_no, ${rank_by ranked_before} AS rank_before
FROM dogs
