-- Every meeting, once from each dog's side; "won" is 1, a half or 0.
WITH places AS (
    SELECT comp_id, stamtavlenamn AS dog, min(placering) AS place
    FROM participants
    WHERE typ_av_sok = 'total' AND placering IS NOT NULL
        AND stamtavlenamn NOT IN ('', 'Oregistrerad')
    GROUP BY ALL
)
SELECT a.dog, b.dog AS opponent, (1 + sign(b.place - a.place)) / 2 AS won
FROM places AS a JOIN places AS b ON a.comp_id = b.comp_id AND a.dog <> b.dog
