WITH bodies AS (${listing_response_audit})
SELECT * FROM (${links_in bodies})
