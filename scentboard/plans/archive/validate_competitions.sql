SELECT record_id, problems = '' AS is_valid, problems
FROM (
    SELECT record_id, concat_ws(',',
        CASE WHEN comp_id IS NULL THEN 'no_id' END,
        CASE WHEN ${date_of datum} IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(typ, '') NOT IN ('TEM', 'TSM') THEN 'bad_type' END,
        CASE WHEN coalesce(klass, '') NOT IN ('NW1', 'NW2', 'NW3', 'ELIT') THEN 'bad_class' END,
        CASE WHEN len(${all_entries}) = 0 THEN 'no_entries' END,
        CASE WHEN len(list_filter(resultat, lambda s: coalesce(s.sok, '') = '')) > 0
            THEN 'no_search_type' END,
        CASE WHEN comp_id IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY comp_id)
            THEN 'repeated' END
    ) AS problems
    FROM (SELECT *, ${competition_id url} AS comp_id FROM competitions)
)
