-- Whether the column differs by at most one code point between the tables a and b.
abs(length(a.$1) - length(b.$1)) <= 1
AND (a.$1 = b.$1 OR list_bool_or(list_transform(
    range(greatest(length(a.$1), length(b.$1))),
    lambda i: left(a.$1, i) = left(b.$1, i) AND (
        substr(a.$1, i + 2) IN (substr(b.$1, i + 1), substr(b.$1, i + 2))
        OR substr(a.$1, i + 1) = substr(b.$1, i + 2)
    )
)))
