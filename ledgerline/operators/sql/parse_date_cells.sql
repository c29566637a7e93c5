-- include: intake_stages, header_stages, mapping_stages, parse_stages, date_parse
SELECT text, parsed FROM parsed_dates
