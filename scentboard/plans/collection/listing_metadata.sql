SELECT record_id,
    coalesce(
        list_filter(w, lambda word: regexp_matches(word, '^\d{4}-\d{2}-\d{2}'))[1],
        CASE WHEN regexp_matches(w[1], '^\d{2,4}[-/]\d{1,2}[-/]\d{2,4}') THEN w[1] END, ''
    ) AS datum,
    CASE WHEN w[2] NOT IN ('TEM', 'TSM', 'NW1', 'NW2', 'NW3', 'ELIT', 'Arrangör:', 'Anordnare:')
        THEN w[2] ELSE '' END AS plats,
    coalesce(
        list_filter(w, lambda word: word IN ('TEM', 'TSM'))[1],
        CASE WHEN w[4] IN ('Utomhus', 'Inomhus') THEN w[4] END, ''
    ) AS typ,
    coalesce(list_filter(w, lambda word: word IN ('NW1', 'NW2', 'NW3', 'ELIT'))[1], '') AS klass,
    coalesce(
        array_to_string(w[organiser + 1:coalesce(coordinator - 1, organiser + 5)], ' '), ''
    ) AS arrangor,
    coalesce(array_to_string(w[coordinator + 1:], ' '), '') AS anordnare
FROM (
    SELECT record_id, ${words original_text} AS w,
        list_position(w, 'Arrangör:') AS organiser, list_position(w, 'Anordnare:') AS coordinator
    FROM subpage_records
)
