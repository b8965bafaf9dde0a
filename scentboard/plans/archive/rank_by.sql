-- A dog's rank in its search type by some mean points; none without them.
CASE WHEN $1 IS NOT NULL THEN row_number() OVER (
    PARTITION BY typ_av_sok ORDER BY $1 DESC NULLS LAST, stamtavlenamn
) END
