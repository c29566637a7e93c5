-- include: intake_stages
SELECT file_path, sheet, header_line, header_score FROM profile
