SELECT klass, typ_av_sok, count(*) AS searches, count(DISTINCT stamtavlenamn) AS dogs,
    avg(poang) AS avg_points, avg(fel) AS avg_faults, avg(tid) AS avg_seconds,
    median(tid) AS median_seconds, avg((fel = 0)::INT) AS fault_free_share
FROM participants
GROUP BY klass, typ_av_sok
