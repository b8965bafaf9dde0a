WITH fitted AS (
    SELECT klass, typ_av_sok, poang AS y, start_position AS x,
        regr_intercept(y, x) OVER cell AS a, regr_slope(y, x) OVER cell AS b,
        avg(x) OVER cell AS mean_x
    FROM participants
    WHERE poang IS NOT NULL AND start_position >= 1
    WINDOW cell AS (PARTITION BY klass, typ_av_sok)
), lines AS (
    SELECT klass, typ_av_sok, count(*) AS searches, max(a) AS intercept, max(b) AS slope,
        sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2) / sum((x - mean_x) ** 2)) AS error
    FROM fitted
    GROUP BY klass, typ_av_sok
    HAVING count(*) >= 5 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT klass, typ_av_sok, searches, if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
    if(abs(slope) < 1e-9, 0, slope) AS slope, if(error < 1e-9, 0, error) AS slope_std_error
FROM lines
