-- include: intake_stages
SELECT file_path, sheet, score, header_line, data_lines, rank, rank = 1 AS best FROM selected
