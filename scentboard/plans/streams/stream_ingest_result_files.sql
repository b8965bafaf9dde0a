SELECT file_name, typ_av_sok, count(*) AS searches, count(poang) AS scored,
    coalesce(sum(poang), 0)::BIGINT AS total_points, count(DISTINCT stamtavlenamn) AS dogs
FROM (${load_participants_table})
GROUP BY file_name, typ_av_sok
