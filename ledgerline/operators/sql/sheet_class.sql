-- include: intake_stages
SELECT file_path, sheet,
       CASE WHEN score >= 3 THEN 'transaction' WHEN score <= 0 THEN 'summary' ELSE 'unknown' END AS sheet_type,
       CASE WHEN score >= 3 THEN 0.7 WHEN score <= 0 THEN 0.6 ELSE 0.0 END AS confidence
FROM profile
