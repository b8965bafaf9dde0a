WITH searches AS (SELECT * EXCLUDE (comp_id, collected_at) FROM participants)
SELECT 1 AS selection_no, * FROM searches WHERE typ_av_sok = 'total'
UNION ALL
SELECT 2, * FROM searches
WHERE typ_av_sok = 'Inomhus' AND typ = 'TSM' AND klass = 'NW1' AND hundras = 'Blandras'
UNION ALL
SELECT 3, * FROM searches WHERE typ_av_sok = 'Behållare' AND domare = 'okänd'
