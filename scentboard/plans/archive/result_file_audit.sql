SELECT file_name,
    CASE WHEN objects IS NOT NULL THEN 'read'
        WHEN starts_with(file_name, 'competition_results_') AND ends_with(file_name, '.json')
            THEN 'unreadable'
        ELSE 'ignored' END AS outcome,
    len(objects) AS records,
    len(list_filter(objects, lambda item: (item ->> 'url') IS NOT NULL)) AS with_url
FROM result_files LEFT JOIN (${readable_files}) USING (file_name)
