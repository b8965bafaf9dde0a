-- The histogram of a column of whole numbers, per search type.
SELECT typ_av_sok, $1 // bin_width * bin_width AS bin_start, bin_width, count(*) AS searches
FROM participants JOIN (
    SELECT typ_av_sok,
        list_filter(
            list_transform(range(54), lambda i: [1, 2, 5][i % 3 + 1] * (10 ** (i // 3))::BIGINT),
            lambda width: 10 * width >= spread
        )[1] AS bin_width
    FROM (SELECT typ_av_sok, max($1) - min($1) AS spread FROM participants GROUP BY typ_av_sok)
) USING (typ_av_sok)
WHERE $1 IS NOT NULL
GROUP BY ALL
