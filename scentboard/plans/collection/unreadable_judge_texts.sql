SELECT url, true AS is_total, coalesce(array_to_string(w, ' '), '') AS judge_text
FROM (${judge_panels})
WHERE len(names) = 0
UNION ALL
SELECT url, false, array_to_string(${words paragraph}, ' ')
FROM (${judge_paragraphs})
WHERE NOT regexp_matches(paragraph, 'Domare[^:]*:')
