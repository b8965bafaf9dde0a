-- The decoded value of an attribute of the markup in the column "element".
list_transform(
    list_filter(
        regexp_extract_all(
            regexp_extract(element, ${any_tag}), '[\w-]+\s*=\s*(?:"[^"]*"|''[^'']*'')'
        ),
        lambda pair: regexp_matches(pair, '(?i)^$1\s*=')
    ),
    lambda pair: ${decoded regexp_extract(pair, '(?s)["''](.*).$', 1)}
)[1]
