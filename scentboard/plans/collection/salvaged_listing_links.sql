WITH salvaged AS (${salvaged_bodies})
SELECT * FROM (SELECT ${competition_id url} AS comp_id, * FROM (${links_in salvaged}))
ANTI JOIN (SELECT ${competition_id url} AS comp_id FROM (${discover_competitions})) USING (comp_id)
WHERE comp_id IS NOT NULL
