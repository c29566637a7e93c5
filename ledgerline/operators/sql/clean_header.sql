-- include: intake_stages, header_stages
SELECT DISTINCT c.h AS header, replace(replace(lower(trim(c.h, E' \t\n\r\f\x0B')), E'\n', ' '), '.', '') AS clean
FROM kept_lines k
JOIN selected s ON k.file_path = s.file_path AND k.sheet = s.sheet AND k.line_no = s.header_line,
     unnest(k.cells) AS c(h)
WHERE c.h IS NOT NULL
