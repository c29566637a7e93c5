-- include: intake_stages, header_stages, mapping_stages
SELECT file_path, sheet, field, column_name AS column FROM mapped
