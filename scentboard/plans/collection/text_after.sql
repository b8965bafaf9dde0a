-- The rest of the line after a label in the column "line".
${stripped regexp_extract_all(line, '$1:[\t-\r\x85\pZ]*([^\n\r]+)', 1)[1]}
