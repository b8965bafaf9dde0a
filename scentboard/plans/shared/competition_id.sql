-- The text after a url's first "arr=", up to the next "&" or "arr=".
string_split(string_split($1, 'arr=')[2], '&')[1]
