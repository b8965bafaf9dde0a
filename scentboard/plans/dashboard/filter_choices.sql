SELECT field, choice, row_number() OVER (PARTITION BY field ORDER BY min(search_id)) AS choice_no,
    count(*) AS searches
FROM participants UNPIVOT (choice FOR field IN (typ, typ_av_sok, klass, domare, hundras))
GROUP BY field, choice
