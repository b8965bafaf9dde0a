SELECT stamtavlenamn, klass, min(held_on) AS first_date, max(held_on) AS last_date,
    count(DISTINCT comp_id) AS competitions,
    (first_date - lag(first_date) OVER (
        PARTITION BY stamtavlenamn ORDER BY list_position(['NW1', 'NW2', 'NW3', 'ELIT'], klass)
    ))::INT AS days_from_previous
FROM (${dated_searches})
WHERE klass IN ('NW1', 'NW2', 'NW3', 'ELIT') AND stamtavlenamn NOT IN ('', 'Oregistrerad')
GROUP BY stamtavlenamn, klass
