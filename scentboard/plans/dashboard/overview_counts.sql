SELECT count(*) AS searches, count(DISTINCT stamtavlenamn) AS dogs,
    count(DISTINCT forare) AS handlers, count(DISTINCT hundras) AS breeds,
    count(DISTINCT plats) AS places, count(DISTINCT arrangor) AS organisers
FROM participants
