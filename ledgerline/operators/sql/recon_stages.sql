-- Invoice-total candidates from raw sheet lines and the ordered best-amount fold.
, sheet_idx AS (
    SELECT file_path, sheet, line_no, cells,
           row_number() OVER (PARTITION BY file_path, sheet ORDER BY line_no) - 1 AS idx
    FROM sheet_lines
),
sheet_widths AS (SELECT file_path, sheet, max(len(cells)) AS width FROM sheet_lines GROUP BY file_path, sheet),
flat_cells AS (
    SELECT l.file_path, l.sheet, l.idx * w.width + (c.pos - 1) AS pos, c.v
    FROM sheet_idx l JOIN sheet_widths w USING (file_path, sheet),
         unnest(l.cells) WITH ORDINALITY AS c(v, pos)
),
total_labels AS (
    SELECT file_path, sheet, pos FROM flat_cells
    WHERE v IS NOT NULL AND regexp_matches(lower(trim(v, E' \t\n\r\f\x0B')),
          'total amount due|grand total|total charges|invoice total|amount due|net amount')
),
raw_candidates AS (
    SELECT lb.file_path, lb.sheet, lb.pos AS label_pos, r.k AS cell_offset,
           trim(replace(replace(c.v, '$', ''), ',', ''), E' \t\n\r\f\x0B') AS t
    FROM total_labels lb CROSS JOIN range(1, 10) AS r(k)
    JOIN flat_cells c ON c.file_path = lb.file_path AND c.sheet = lb.sheet AND c.pos = lb.pos + r.k
),
cands AS (
    SELECT file_path, sheet,
           replace(split_part(split_part(regexp_extract(file_path, '[^/]*$'), ' ', 1), '-', 1), '_', '') AS vendor_key,
           CAST(label_pos AS BIGINT) AS label_pos, CAST(cell_offset AS INTEGER) AS cell_offset,
           CAST(t AS DOUBLE) AS amount,
           regexp_matches(lower(sheet), 'invoice|summary|total|billing') AS summary_sheet
    FROM raw_candidates
    WHERE t IS NOT NULL AND t <> '' AND lower(t) <> 'nan'
      AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND CAST(t AS DOUBLE) > 5.0
),
label_order AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_key ORDER BY file_path, sheet, label_pos) AS i
    FROM (SELECT DISTINCT vendor_key, file_path, sheet, label_pos FROM cands)
),
fold AS (
    WITH RECURSIVE steps(vendor_key, i, best, is_set) AS (
        SELECT DISTINCT vendor_key, CAST(0 AS BIGINT), CAST(0.0 AS DOUBLE), false FROM label_order
        UNION ALL
        SELECT s.vendor_key, s.i + 1,
               coalesce(pick.amount, s.best), s.is_set OR pick.amount IS NOT NULL
        FROM steps s
        JOIN label_order o ON o.vendor_key = s.vendor_key AND o.i = s.i + 1
        LEFT JOIN LATERAL (
            SELECT c.amount FROM cands c
            WHERE c.file_path = o.file_path AND c.sheet = o.sheet AND c.label_pos = o.label_pos
              AND (c.amount > s.best OR c.summary_sheet)
            ORDER BY c.cell_offset LIMIT 1
        ) pick ON true
    )
    SELECT * FROM steps
),
billed AS (
    SELECT vendor_key, best AS billed FROM fold
    WHERE is_set QUALIFY row_number() OVER (PARTITION BY vendor_key ORDER BY i DESC) = 1
)
