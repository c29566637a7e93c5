-- include: intake_stages
, header_cells AS (
    SELECT k.file_path, k.sheet, trim(c.h, E' \t\n\r\f\x0B') AS h, c.pos
    FROM kept_lines k JOIN selected s ON k.file_path = s.file_path AND k.sheet = s.sheet AND k.line_no = s.header_line,
         unnest(k.cells) WITH ORDINALITY AS c(h, pos)
    WHERE c.h IS NOT NULL
),
first_cells AS (
    SELECT * FROM header_cells QUALIFY row_number() OVER (PARTITION BY file_path, sheet, h ORDER BY pos) = 1
),
diff AS (SELECT * FROM mapping_corrections WHERE original_column IS DISTINCT FROM corrected_column),
patterns AS (
    SELECT vendor, field, arg_max(corrected_column, (corrected_at, correction_id)) AS preferred_column,
           list(DISTINCT replace(replace(lower(trim(corrected_column, E' \t\n\r\f\x0B')), E'\n', ' '), '.', '')) AS learned
    FROM diff WHERE corrected_column IS NOT NULL GROUP BY vendor, field
),
sheets AS (
    SELECT DISTINCT file_path, sheet,
           replace(split_part(split_part(regexp_extract(file_path, '[^/]*$'), ' ', 1), '-', 1), '_', '') AS vendor
    FROM first_cells
),
candidates AS (
    SELECT s.file_path, s.sheet, p.field,
           (SELECT f.h FROM first_cells f WHERE f.file_path = s.file_path AND f.sheet = s.sheet
              AND f.h = p.preferred_column LIMIT 1) AS preferred,
           (SELECT f.h FROM first_cells f WHERE f.file_path = s.file_path AND f.sheet = s.sheet
              AND list_contains(p.learned, replace(replace(lower(trim(f.h, E' \t\n\r\f\x0B')), E'\n', ' '), '.', ''))
            ORDER BY f.pos LIMIT 1) AS learned
    FROM sheets s JOIN patterns p ON p.vendor = s.vendor
)
SELECT file_path, sheet, field, coalesce(preferred, learned) AS column,
       CASE WHEN preferred IS NOT NULL THEN 'preferred' ELSE 'learned' END AS how
FROM candidates WHERE coalesce(preferred, learned) IS NOT NULL
