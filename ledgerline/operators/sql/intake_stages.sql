-- Kept files, the 100-line preview of each sheet and the per-sheet profile.
kept_lines AS (
    SELECT * FROM sheet_lines
    WHERE (suffix(lower(regexp_extract(file_path, '[^/]*$')), '.xlsx')
           OR suffix(lower(regexp_extract(file_path, '[^/]*$')), '.xls')
           OR suffix(lower(regexp_extract(file_path, '[^/]*$')), '.csv'))
      AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '~$')
),
prev AS (
    SELECT * FROM kept_lines
    QUALIFY row_number() OVER (PARTITION BY file_path, sheet ORDER BY line_no) <= 100
),
line_scores AS (
    SELECT file_path, sheet, line_no,
           len(list_filter(cells, lambda x: x IS NOT NULL AND regexp_matches(lower(x),
               'language|date|charge|amount|minutes|duration|service|interpreter|session id|start time|call date|invoice number|client id|description|quantity')))
           + CASE WHEN len(list_filter(cells, lambda x: x IS NOT NULL)) > 3 THEN 1 ELSE 0 END AS ls
    FROM prev
),
headers_found AS (
    SELECT file_path, sheet, line_no AS header_line, ls AS header_score FROM line_scores WHERE ls >= 2
    QUALIFY row_number() OVER (PARTITION BY file_path, sheet ORDER BY ls DESC, line_no) = 1
),
texts AS (
    SELECT file_path, sheet, CAST(count(*) AS INTEGER) AS preview_lines,
           lower(array_to_string(flatten(list(list_filter(cells, lambda x: x IS NOT NULL) ORDER BY line_no)), ' ')) AS text
    FROM prev GROUP BY file_path, sheet
),
profile AS (
    SELECT t.file_path, t.sheet, t.preview_lines,
           CAST((CASE WHEN contains(text, 'language') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'date') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'minutes') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'duration') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'session') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'call') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'charge') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'amount') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'interpreter') THEN 1 ELSE 0 END)
              + (CASE WHEN contains(text, 'service') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'total new charges') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'bill to:') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'remit to:') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'thank you for') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'invoice summary') THEN 1 ELSE 0 END)
              - 2 * (CASE WHEN contains(text, 'payment due') THEN 1 ELSE 0 END)
              + (CASE WHEN preview_lines > 30 THEN 2 ELSE 0 END)
              - (CASE WHEN preview_lines < 10 THEN 2 ELSE 0 END) AS INTEGER) AS score,
           CAST(h.header_line AS INTEGER) AS header_line,
           CAST(coalesce(h.header_score, 0) AS INTEGER) AS header_score
    FROM texts t LEFT JOIN headers_found h USING (file_path, sheet)
),
data_counts AS (
    SELECT k.file_path, k.sheet, count(*) AS data_lines
    FROM kept_lines k JOIN profile p USING (file_path, sheet)
    WHERE p.header_line IS NOT NULL AND k.line_no > p.header_line
      AND len(list_filter(k.cells, lambda x: x IS NOT NULL)) > 0
    GROUP BY ALL
),
selected AS (
    SELECT p.file_path, p.sheet, p.score, p.header_line, CAST(coalesce(d.data_lines, 0) AS BIGINT) AS data_lines,
           CAST(row_number() OVER (PARTITION BY p.file_path ORDER BY p.score DESC, p.sheet) AS INTEGER) AS rank
    FROM profile p LEFT JOIN data_counts d USING (file_path, sheet)
    WHERE p.score >= 3 AND p.header_line IS NOT NULL AND coalesce(d.data_lines, 0) >= 5
)
