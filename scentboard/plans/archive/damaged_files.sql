-- The unreadable result files, with their texts.
SELECT * FROM result_files
WHERE file_name IN (SELECT file_name FROM (${result_file_audit}) WHERE outcome = 'unreadable')
