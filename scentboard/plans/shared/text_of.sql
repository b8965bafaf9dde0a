-- An element's decoded text nodes, run together.
list_transform([regexp_replace($1, ${any_tag}, '', 'g')], lambda raw: ${decoded raw})[1]
