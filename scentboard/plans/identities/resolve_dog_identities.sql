WITH RECURSIVE teams AS (
    SELECT name, forare, ${normal_form name} AS form, searches
    FROM (SELECT stamtavlenamn AS name, forare, count(*) AS searches FROM participants GROUP BY ALL)
    WHERE name NOT IN ('', 'Oregistrerad')
), names AS (
    SELECT name, sum(searches) AS searches FROM teams GROUP BY name
), links AS MATERIALIZED (
    SELECT a.name, b.name AS other
    FROM teams AS a JOIN teams AS b USING (forare)
    WHERE forare <> '' AND ${at_most_one_edit form}
), reached (origin, name) AS (
    SELECT name, name FROM names
    UNION
    SELECT origin, other FROM reached JOIN links USING (name)
)
SELECT origin AS stamtavlenamn, first(name ORDER BY searches DESC, name) AS dog_name,
    count(*) AS spellings, sum(searches)::BIGINT AS dog_searches
FROM reached JOIN names USING (name)
GROUP BY origin
