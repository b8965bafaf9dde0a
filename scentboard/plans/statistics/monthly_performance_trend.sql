WITH months AS (
    SELECT klass, typ_av_sok, date_trunc('month', held_on)::DATE AS month_start,
        count(*) AS searches, count(DISTINCT comp_id) AS competitions, avg(poang) AS avg_points,
        sum(poang) AS points, count(poang) AS scored
    FROM (${dated_searches})
    GROUP BY ALL
)
SELECT klass, typ_av_sok, m.month_start, m.searches, m.competitions, m.avg_points,
    sum(past.points) FILTER (age BETWEEN 0 AND 11)
        / sum(past.scored) FILTER (age BETWEEN 0 AND 11) AS avg_points_12m,
    max(past.avg_points) FILTER (age = 12) AS avg_points_year_before
FROM months AS m JOIN months AS past USING (klass, typ_av_sok),
    LATERAL (SELECT date_diff('month', past.month_start, m.month_start) AS age)
GROUP BY ALL
