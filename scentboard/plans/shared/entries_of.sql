-- One row per entry of a table of records, with the structs "result_set" and "entry".
SELECT *, unnest(result_set.tabell) AS entry, generate_subscripts(result_set.tabell, 1) AS entry_no
FROM (
    SELECT * EXCLUDE (resultat),
        unnest(resultat) AS result_set, generate_subscripts(resultat, 1) AS set_no
    FROM $1
)
