-- include: intake_stages
SELECT p.file_path, p.sheet, CASE WHEN p.score >= 3 THEN 'OK' ELSE 'SKIP' END AS status, p.score,
       p.header_line,
       CASE WHEN p.score >= 3 THEN 'transaction' WHEN p.score <= 0 THEN 'summary' ELSE 'unknown' END AS sheet_type,
       CAST(count(*) OVER (PARTITION BY p.file_path) AS BIGINT) AS sheets_in_file,
       b.sheet AS best_sheet
FROM profile p LEFT JOIN (SELECT file_path, sheet FROM selected WHERE rank = 1) b USING (file_path)
