-- A pattern for the elements with a given tag name.
'(?is)<$1(?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*)?>.*?</$1>'
