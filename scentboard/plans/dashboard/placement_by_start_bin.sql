SELECT typ_av_sok, (floor((start_position - 1) / width) * width + 1)::BIGINT AS start_binned,
    round_even(10 * sum(placering) / count(*), 0) / 10 AS avg_placement, count(*) AS searches,
    round_even(10 * sum(start_position) / count(*), 0) / 10 AS avg_start_pos
FROM (
    SELECT *, greatest(max(start_position) OVER (PARTITION BY typ_av_sok) // 10, 1) AS width
    FROM participants
    WHERE start_position IS NOT NULL AND placering IS NOT NULL
)
GROUP BY typ_av_sok, start_binned
HAVING searches >= 5
