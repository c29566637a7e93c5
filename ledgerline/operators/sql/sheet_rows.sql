-- include: intake_stages, header_stages
SELECT file_path, sheet, line_no, map_from_entries(list({'key': column_name, 'value': value} ORDER BY pos)) AS raw
FROM data_cells GROUP BY file_path, sheet, line_no
