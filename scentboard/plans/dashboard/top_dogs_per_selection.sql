SELECT typ_av_sok, coalesce(typ, 'All') AS typ, coalesce(klass, 'All') AS klass,
    row_number() OVER (
        PARTITION BY typ_av_sok, typ, klass ORDER BY avg_points DESC, stamtavlenamn
    )::INT AS rank_no,
    stamtavlenamn, avg_points, searches
FROM (
    SELECT typ_av_sok, typ, klass, stamtavlenamn,
        sum(poang) / count(*) AS avg_points, count(*) AS searches
    FROM participants
    WHERE poang IS NOT NULL
    GROUP BY typ_av_sok, stamtavlenamn, CUBE (typ, klass)
    HAVING searches >= 10 AND NOT list_contains([typ, klass], 'All')
)
QUALIFY rank_no <= 10
