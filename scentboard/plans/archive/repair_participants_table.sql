WITH kept AS MATERIALIZED (
    SELECT * EXCLUDE (search_id, collected_at), min(search_id) AS search_id, count(*) AS copies
    FROM participants
    GROUP BY ALL
), pedigrees AS (
    SELECT forare, hund_namn, stamtavlenamn AS voted FROM kept
    WHERE '' NOT IN (forare, hund_namn, stamtavlenamn)
    GROUP BY forare, hund_namn, stamtavlenamn
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY forare, hund_namn)
), facts AS (
    SELECT stamtavlenamn AS dog, fact, voted
    FROM (UNPIVOT kept ON hund_namn, hundras INTO NAME fact VALUE voted)
    WHERE voted <> '' AND stamtavlenamn NOT IN ('', 'Oregistrerad')
    GROUP BY dog, fact, voted
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY dog, fact)
), named AS (
    SELECT kept.*, datum[:10] AS iso, coalesce(nullif(stamtavlenamn, ''), voted, '') AS dog
    FROM kept LEFT JOIN pedigrees USING (forare, hund_namn)
)
SELECT search_id,
    CASE WHEN regexp_full_match(datum, '\d\d/\d\d?/\d\d?')
        THEN TRY_CAST('20' || replace(datum, '/', '-') AS DATE) ELSE ${date_of iso} END AS held_on,
    named.dog AS stamtavlenamn,
    coalesce(nullif(hund_namn, ''), call_names.voted, '') AS hund_namn,
    coalesce(nullif(hundras, ''), breeds.voted, '') AS hundras, copies
FROM named
LEFT JOIN facts AS call_names ON call_names.dog = named.dog AND call_names.fact = 'hund_namn'
LEFT JOIN facts AS breeds ON breeds.dog = named.dog AND breeds.fact = 'hundras'
