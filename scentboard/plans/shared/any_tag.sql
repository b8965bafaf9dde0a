-- A pattern for any tag.
'</?[A-Za-z](?:"[^"]*"|''[^'']*''|[^>"''])*>'
