WITH complete AS (
    SELECT record_id, set_no, entry_no, entry.placement, entry.points, entry.faults,
        if(${seconds_of entry.time_text} IS NULL, NULL,
            string_split(replace(entry.time_text, ',', '.'), ':'))::DECIMAL(30, 15)[] AS pieces,
        round(ifnull(pieces[-3], 0) * 3600 + ifnull(pieces[-2], 0) * 60 + pieces[-1], 2) * 100
            AS hundredths
    FROM (${entries_of competitions})
    WHERE entry.placement + entry.points + entry.faults + hundredths IS NOT NULL
)
SELECT record_id, set_no::INT AS set_no, a.entry_no::INT AS entry_no, a.placement,
    count(*) AS conflicts
FROM complete a JOIN complete b USING (record_id, set_no)
WHERE b.placement <= a.placement
    AND (-a.points, a.faults, a.hundredths) < (-b.points, b.faults, b.hundredths)
GROUP BY ALL
