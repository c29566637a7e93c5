-- include: intake_stages, header_stages, mapping_stages, parse_stages, date_parse, amount_parse
, std_sheet AS (
    SELECT r.file_path, r.sheet, r.line_no, regexp_extract(r.file_path, '[^/]*$') AS source_file,
           replace(split_part(split_part(regexp_extract(r.file_path, '[^/]*$'), ' ', 1), '-', 1), '_', '') AS vendor,
           d.parsed AS date, trim(r.language_cell, E' \t\n\r\f\x0B') AS language,
           CASE WHEN r.mapping['modality'] IS NULL THEN 'UNKNOWN' ELSE trim(r.modality_cell, E' \t\n\r\f\x0B') END AS modality,
           coalesce(m.value, 0.0) AS minutes, coalesce(c.value, 0.0) AS charge
    FROM mapped_rows r
    LEFT JOIN parsed_dates d ON d.text = r.date_cell
    LEFT JOIN parsed_amounts m ON m.text = r.minutes_cell
    LEFT JOIN parsed_amounts c ON c.text = r.charge_cell
    WHERE r.mapping['date'] IS NOT NULL AND r.mapping['language'] IS NOT NULL
)
SELECT file_path, sheet, line_no, source_file, vendor, date, language, modality, minutes, charge,
       CASE WHEN minutes > 0 THEN charge / minutes ELSE 0.0 END AS rate_per_minute
FROM std_sheet
WHERE date IS NOT NULL AND language IS NOT NULL AND language <> '' AND lower(language) <> 'nan'
