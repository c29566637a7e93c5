-- include: intake_stages
SELECT file_path, sheet, line_no, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS col_no,
       unnest(cells) AS value
FROM kept_lines
