SELECT stamtavlenamn,
    first_value(stamtavlenamn) OVER (
        PARTITION BY form ORDER BY searches DESC, stamtavlenamn
    ) AS preferred_name,
    searches, count(*) OVER (PARTITION BY form) AS spellings
FROM (
    SELECT stamtavlenamn, ${normal_form stamtavlenamn} AS form, searches
    FROM (SELECT stamtavlenamn, count(*) AS searches FROM participants GROUP BY ALL)
)
WHERE form <> ''
QUALIFY spellings > 1
