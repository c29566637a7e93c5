SELECT source_file, sheet, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS extracted,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS dropped
FROM (SELECT source_file, sheet,
             coalesce(call_date IS NOT NULL
                      AND trim(language, E' \t\n\r\f\x0B') <> ''
                      AND lower(trim(language, E' \t\n\r\f\x0B')) <> 'nan', false) AS ok
      FROM call_lines)
GROUP BY source_file, sheet
