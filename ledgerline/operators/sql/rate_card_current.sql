SELECT vendor, modality, language, rate_per_minute, source_null_language, line_no
FROM (SELECT CASE WHEN vendor = 'ANY' THEN NULL ELSE vendor END AS vendor,
             CASE WHEN modality = 'ANY' THEN NULL ELSE modality END AS modality,
             CASE WHEN language = 'ANY' THEN NULL ELSE language END AS language,
             rate_per_minute, language IS NULL AS source_null_language, line_no
      FROM rate_card)
QUALIFY row_number() OVER (PARTITION BY vendor, modality, language, source_null_language ORDER BY line_no DESC) = 1
