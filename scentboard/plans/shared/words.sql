-- The pieces of a text between Unicode white space.
regexp_extract_all($1, '[^\t-\r\x85\pZ]+')
