-- The text with the site's entities decoded.
replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace($1,
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)),
    '&aring;', 'å'), '&auml;', 'ä'), '&ouml;', 'ö'), '&Aring;', 'Å'), '&Auml;', 'Ä'),
    '&Ouml;', 'Ö'), '&amp;', '&')
