SELECT typ_av_sok,
    CASE WHEN tid <= 30 THEN 1 WHEN tid <= 60 THEN 2 WHEN tid <= 120 THEN 3 WHEN tid <= 300 THEN 4
        ELSE 5 END AS bucket_no,
    ['<30s', '30-60s', '1-2min', '2-5min', '>5min'][bucket_no] AS bucket, count(*) AS searches
FROM participants
WHERE tid > 0
GROUP BY typ_av_sok, bucket_no
