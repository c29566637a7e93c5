-- include: intake_stages
, widths AS (SELECT file_path, sheet, max(len(cells)) AS w FROM prev GROUP BY file_path, sheet),
padded AS (
    SELECT p.file_path, p.sheet, p.line_no,
           list_transform(range(1, w.w + 1), lambda i: coalesce(p.cells[i], '')) AS pc
    FROM prev p JOIN widths w USING (file_path, sheet)
),
bodies AS (
    SELECT file_path, sheet, array_to_string(flatten(list(pc ORDER BY line_no))[1:200], '|') AS body
    FROM padded GROUP BY file_path, sheet
)
SELECT file_path, sheet,
       substring(sha256(regexp_extract(file_path, '[^/]*$') || '::' || sheet || '::' || body), 1, 16) AS signature
FROM bodies
