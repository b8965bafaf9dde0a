SELECT dog AS dog_a, opponent AS dog_b, count(*) AS meetings, count(*) FILTER (won = 1) AS wins_a,
    count(*) FILTER (won = 0) AS wins_b, count(*) FILTER (won = 0.5) AS draws
FROM (${all_meetings})
WHERE dog < opponent
GROUP BY dog, opponent
HAVING meetings >= 2
