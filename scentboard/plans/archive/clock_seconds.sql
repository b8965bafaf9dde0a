SELECT time_text, ${seconds_of time_text} AS seconds, count(*) AS entries
FROM (SELECT entry.time_text FROM (${entries_of competitions}))
WHERE time_text IS NOT NULL
GROUP BY time_text
