WITH RECURSIVE games AS MATERIALIZED (${all_meetings}),
ratings (iteration, dog, meetings, wins, strength) AS (
    SELECT 0, dog, count(*), sum(won), 1::DOUBLE FROM games GROUP BY dog
    UNION ALL
    SELECT s.iteration + 1, s.dog, s.meetings, s.wins,
        (s.wins + 1) / (2 / (s.strength + 1) + sum(1 / (s.strength + t.strength)))
    FROM games JOIN ratings AS s ON s.dog = games.dog JOIN ratings AS t ON t.dog = games.opponent
    WHERE s.iteration < 20
    GROUP BY s.iteration, s.dog, s.meetings, s.wins, s.strength
)
SELECT dog AS stamtavlenamn, meetings, wins, strength FROM ratings WHERE iteration = 20
