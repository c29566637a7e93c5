-- include: intake_stages, header_stages, mapping_stages, parse_stages, amount_parse
SELECT text, value FROM parsed_amounts
