SELECT search_id, stamtavlenamn, typ_av_sok, held_on, row_number() OVER history AS start_no,
    avg(poang) OVER (history ROWS 4 PRECEDING) AS form_points,
    max(poang) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
    coalesce(poang > best_before, false) AS personal_best
FROM (${dated_searches})
WHERE poang IS NOT NULL AND stamtavlenamn <> ''
WINDOW history AS (PARTITION BY stamtavlenamn, typ_av_sok ORDER BY held_on, search_id)
