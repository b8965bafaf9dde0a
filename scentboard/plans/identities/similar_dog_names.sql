WITH names AS (
    SELECT stamtavlenamn AS name, count(*) AS searches,
        coalesce(list(DISTINCT forare) FILTER (forare <> ''), []) AS handlers
    FROM participants WHERE stamtavlenamn <> '' GROUP BY stamtavlenamn
)
SELECT a.name AS name_a, b.name AS name_b, a.searches AS searches_a, b.searches AS searches_b,
    list_has_any(a.handlers, b.handlers) AS same_handler
FROM names AS a JOIN names AS b ON a.name < b.name
-- One edit cannot touch both the first and the last five characters of a longer name.
WHERE CASE WHEN length(a.name) <= 11 OR left(a.name, 5) = left(b.name, 5)
    OR right(a.name, 5) = right(b.name, 5) THEN ${at_most_one_edit name} END
