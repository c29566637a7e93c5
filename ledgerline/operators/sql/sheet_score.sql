-- include: intake_stages
SELECT file_path, sheet, preview_lines, score FROM profile
