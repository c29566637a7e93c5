-- Header cells of selected sheets (first position per trimmed text) and their data lines.
, header_cells AS (
    SELECT k.file_path, k.sheet, s.header_line, trim(c.h, E' \t\n\r\f\x0B') AS h, c.pos
    FROM kept_lines k
    JOIN selected s ON k.file_path = s.file_path AND k.sheet = s.sheet AND k.line_no = s.header_line,
         unnest(k.cells) WITH ORDINALITY AS c(h, pos)
    WHERE c.h IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k.file_path, k.sheet, trim(c.h, E' \t\n\r\f\x0B') ORDER BY c.pos) = 1
),
data_lines AS (
    SELECT k.file_path, k.sheet, k.line_no, k.cells
    FROM kept_lines k JOIN selected s ON k.file_path = s.file_path AND k.sheet = s.sheet
    WHERE k.line_no > s.header_line AND len(list_filter(k.cells, lambda x: x IS NOT NULL)) > 0
),
data_cells AS (
    SELECT d.file_path, d.sheet, d.line_no, h.h AS column_name, h.pos, d.cells[h.pos] AS value
    FROM data_lines d JOIN header_cells h ON d.file_path = h.file_path AND d.sheet = h.sheet
)
