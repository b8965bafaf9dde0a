-- The date if the whole text is a real YYYY-MM-DD date.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') AND $1 >= '0001' THEN TRY_CAST($1 AS DATE) END
