-- A clock text in seconds, or null.
CASE WHEN regexp_full_match($1, '(\d+,?\d*|,\d+)(:(\d+,?\d*|,\d+)){0,2}') THEN
    list_reduce(
        TRY_CAST(string_split(replace($1, ',', '.'), ':') AS DOUBLE[]),
        lambda larger, piece: larger * 60 + piece
    )
END
