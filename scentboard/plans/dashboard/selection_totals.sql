SELECT typ_av_sok, coalesce(typ, 'All') AS typ, coalesce(klass, 'All') AS klass,
    coalesce(domare, 'All') AS domare, coalesce(hundras, 'All') AS hundras, searches, avg_points
FROM (
    SELECT typ_av_sok, typ, klass, domare, hundras, count(*) AS searches, avg(poang) AS avg_points
    FROM participants
    GROUP BY typ_av_sok, CUBE (typ, klass, domare, hundras)
    HAVING NOT list_contains([typ, klass, domare, hundras], 'All')
)
