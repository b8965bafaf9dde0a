WITH RECURSIVE format(path, expected) AS (
    SELECT unnest(['[]', '[].resultat[]', '[].resultat[].tabell[]']), 'object'
    UNION ALL
    SELECT '[].resultat' || unnest(['', '[].domare', '[].tabell']), 'list'
    UNION ALL
    SELECT '[].' || unnest([
        'url', 'datum', 'plats', 'typ', 'klass', 'arrangör', 'anordnare',
        'resultat[].sök', 'resultat[].domare[]'
    ]), 'string'
    UNION ALL
    SELECT '[].resultat[].tabell[].'
        || unnest(['dog_call_name', 'time', 'handler', 'dog_full_name', 'dog_breed']), 'string'
    UNION ALL
    SELECT '[].resultat[].tabell[].'
        || unnest(['placement', 'points', 'faults', 'start_number']), 'integer'
), found(file_name, written_at, path, kind, content) AS (
    SELECT file_name, written_at, '[]', 'object', unnest(objects) FROM (${readable_files})
    UNION ALL
    SELECT file_name, written_at,
        opened.path || CASE WHEN kind = 'list' THEN '[]'
            WHEN regexp_matches(held.key, '[.\[]') THEN '."' || held.key || '"'
            ELSE '.' || held.key END,
        CASE WHEN held.type = 'VARCHAR' THEN 'string'
            WHEN held.type = 'ARRAY' THEN 'list'
            WHEN held.type IN ('NULL', 'OBJECT', 'BOOLEAN') THEN lower(held.type)
            WHEN held.type <> 'DOUBLE' AND try_cast(held.value AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'number' END,
        held.value
    FROM (
        SELECT * FROM found JOIN format USING (path)
        WHERE kind = expected AND kind IN ('object', 'list')
    ) AS opened, json_each(opened.content) AS held
)
SELECT path, kind, expected,
    CASE WHEN expected IS NULL THEN 'unknown_key'
        WHEN kind IN (expected, 'null') THEN 'read'
        WHEN expected = 'string' THEN 'read_as_text'
        ELSE 'wrong_type' END AS verdict,
    count(*) AS occurrences, count(DISTINCT file_name) AS files,
    arg_min(file_name, (written_at, file_name)) AS first_file,
    min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM found LEFT JOIN format USING (path)
GROUP BY path, kind, expected
