-- include: intake_stages
, header_cells AS (
    SELECT DISTINCT k.file_path, k.sheet, trim(unnest(k.cells), E' \t\n\r\f\x0B') AS h
    FROM kept_lines k JOIN selected s ON k.file_path = s.file_path AND k.sheet = s.sheet AND k.line_no = s.header_line
)
SELECT file_path, sheet,
       substring(sha256(array_to_string(list_sort(list(lower(h))), '|')), 1, 16) AS signature
FROM header_cells WHERE h IS NOT NULL GROUP BY file_path, sheet
