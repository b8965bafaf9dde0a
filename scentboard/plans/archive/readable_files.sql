-- The result files whose whole text is a JSON array of objects, with the list of those objects.
SELECT file_name, written_at,
    CASE WHEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\[')
        THEN json_extract(file_text, '$[*]') END AS objects
FROM result_files
WHERE starts_with(file_name, 'competition_results_') AND ends_with(file_name, '.json')
    AND len(list_filter(objects, lambda item: json_type(item) = 'OBJECT')) = len(objects)
