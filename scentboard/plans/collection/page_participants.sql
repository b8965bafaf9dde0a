WITH pages AS (${good_pages result_pages})
${parsed_entries pages}
