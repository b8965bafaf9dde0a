-- A name in NFC and lower case, its words joined by single spaces.
coalesce(array_to_string(${words lower(nfc_normalize($1))}, ' '), '')
