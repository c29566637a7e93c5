-- include: intake_stages, header_stages
, sample AS (
    SELECT file_path, sheet, column_name, trim(value, E' \t\n\r\f\x0B') AS t FROM data_cells WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path, sheet, column_name ORDER BY line_no) <= 100
),
scores AS (
    SELECT file_path, sheet, column_name, count(*) AS n,
           count(*) FILTER (WHERE regexp_full_match(t, re) OR regexp_full_match(split_part(t, ' ', 1), re)) AS hits
    FROM sample, (SELECT '(?:[0-9]{4}-[0-9]{2}-[0-9]{2})|(?:[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}[\s\S]*)|(?:[0-9]{2}/[0-9]{2}/[0-9]{4})|(?:[0-9]{2}/[0-9]{2}/[0-9]{4}\s+[0-9]{2}:[0-9]{2}[\s\S]*)|(?:[0-9]{4}/[0-9]{2}/[0-9]{2})|(?:[0-9]{4}-[0-9]{2})|(?:[0-9]{2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4}))|(?:[A-Za-z]{3}\s+[0-9]{1,2},?\s+[0-9]{4})|(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4})' AS re) r
    GROUP BY ALL
)
SELECT h.file_path, h.sheet, h.h AS column, CAST(coalesce(s.n, 0) AS INTEGER) AS sample_size,
       CASE WHEN coalesce(s.n, 0) > 0 THEN s.hits / s.n ELSE 0.0 END AS date_score
FROM header_cells h LEFT JOIN scores s ON s.file_path = h.file_path AND s.sheet = h.sheet AND s.column_name = h.h
