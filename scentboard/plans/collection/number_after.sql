-- The digits after a label in the column "line".
regexp_extract_all(line, '$1:[\t-\r\x85\pZ]*(\d+)', 1)[1]
