SELECT file, replace(split_part(split_part(regexp_extract(file, '[^/]*$'), ' ', 1), '-', 1), '_', '') AS vendor_key
FROM (SELECT file_path AS file FROM sheet_lines UNION SELECT source_file FROM call_lines)
