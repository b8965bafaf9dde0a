SELECT stamtavlenamn,
    row_number() OVER (PARTITION BY stamtavlenamn ORDER BY datum DESC, search_id)::INT AS recent_no,
    datum, plats, typ_av_sok, poang, placering
FROM participants
WHERE stamtavlenamn <> ''
QUALIFY recent_no <= 10
