WITH timed AS (
    SELECT * FROM participants WHERE tid IS NOT NULL AND poang IS NOT NULL
), ranges AS (
    SELECT typ_av_sok, min(tid) = max(tid) AS all_equal,
        if(all_equal, if(min(tid) = 0, 0.001, min(tid) * 0.001), 0) AS pad,
        min(tid) - pad AS lo, max(tid) + pad AS hi
    FROM timed GROUP BY typ_av_sok
), bins AS (
    SELECT *, lo + (bin_no - 1) * ((hi - lo) / 10) AS above,
        CASE WHEN bin_no = 10 THEN hi ELSE lo + bin_no * ((hi - lo) / 10) END AS upper_edge,
        if(bin_no = 1 AND NOT all_equal, lo - (hi - lo) * 0.001, above) AS lower_edge,
        greatest(ceil(-log10((hi - lo) / 10)), 0)::INT AS decimals
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM ranges)
)
SELECT typ_av_sok, bin_no, lower_edge, upper_edge,
    printf(
        replace('(%.#f, %.#f]', '#', decimals::VARCHAR),
        round_even(lower_edge, decimals) + 0.0, round_even(upper_edge, decimals)
    ) AS label,
    avg(poang) AS avg_points, count(*) AS searches
FROM timed JOIN bins USING (typ_av_sok)
WHERE (tid > above OR bin_no = 1) AND tid <= upper_edge
GROUP BY ALL
HAVING searches >= 5
