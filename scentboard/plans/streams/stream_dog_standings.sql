SELECT stamtavlenamn, typ_av_sok, count(*) AS searches, count(poang) AS scored,
    avg(poang) AS avg_points, min(tid) FILTER (tid > 0) AS best_seconds, scored >= 10 AS qualified
FROM (SELECT DISTINCT * EXCLUDE (search_id, collected_at) FROM participants)
GROUP BY stamtavlenamn, typ_av_sok
