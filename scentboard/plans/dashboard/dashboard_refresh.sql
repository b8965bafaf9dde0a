WITH loaded AS MATERIALIZED (${load_participants_table}),
participants AS (SELECT * FROM loaded WHERE typ_av_sok = 'total')
SELECT 'overview' AS panel, 'searches' AS label, count(*) AS n, NULL::DOUBLE AS mean FROM loaded
UNION ALL SELECT 'overview', 'breeds', count(DISTINCT hundras), NULL FROM loaded
UNION ALL SELECT 'overview', 'handlers', count(DISTINCT forare), NULL FROM loaded
UNION ALL SELECT 'overview', 'organisers', count(DISTINCT arrangor), NULL FROM loaded
UNION ALL SELECT 'overview', 'selected', count(*), NULL FROM participants
UNION ALL SELECT 'points_histogram', bin_start::VARCHAR, searches, NULL FROM (${points_histogram})
UNION ALL SELECT 'faults_histogram', bin_start::VARCHAR, searches, NULL FROM (${faults_histogram})
UNION ALL SELECT 'time_buckets', bucket, searches, NULL FROM (${time_buckets})
UNION ALL
SELECT 'points_by_time_bin', bin_no::VARCHAR, searches, avg_points FROM (${points_by_time_bin})
UNION ALL
SELECT 'placement_by_start_bin', start_binned::VARCHAR, searches, avg_placement
FROM (${placement_by_start_bin})
UNION ALL SELECT 'top_dogs', stamtavlenamn, searches, avg_points FROM (${top_dogs})
UNION ALL
SELECT 'dog', typ_av_sok, count(*), avg(poang)
FROM loaded
WHERE stamtavlenamn <> '' AND stamtavlenamn = (
    SELECT stamtavlenamn FROM participants ORDER BY file_name, record_no, set_no, entry_no LIMIT 1
)
GROUP BY typ_av_sok
