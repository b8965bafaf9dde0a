WITH RECURSIVE teams AS (
    SELECT DISTINCT forare, stamtavlenamn FROM participants
    WHERE forare <> '' AND stamtavlenamn NOT IN ('', 'Oregistrerad')
), reached (origin, forare) AS (
    SELECT forare, forare FROM teams
    UNION
    SELECT origin, b.forare
    FROM reached JOIN teams AS a USING (forare) JOIN teams AS b USING (stamtavlenamn)
)
SELECT origin AS forare, min(teams.forare) AS group_name,
    count(DISTINCT teams.forare) AS handlers, count(DISTINCT stamtavlenamn) AS dogs
FROM reached JOIN teams USING (forare)
GROUP BY origin
