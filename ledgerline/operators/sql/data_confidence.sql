-- include: intake_stages, header_stages, mapping_stages, parse_stages, date_parse
, first_rows AS (
    SELECT * FROM mapped_rows QUALIFY row_number() OVER (PARTITION BY file_path, sheet ORDER BY line_no) <= 50
),
checked AS (
    SELECT f.file_path, f.sheet,
           count(f.date_cell) AS n_date, count(*) FILTER (WHERE f.date_cell IS NOT NULL AND d.parsed IS NOT NULL) AS ok_date,
           count(f.language_cell) AS n_language,
           count(*) FILTER (WHERE trim(f.language_cell, E' \t\n\r\f\x0B') <> ''
                              AND lower(trim(f.language_cell, E' \t\n\r\f\x0B')) <> 'nan') AS ok_language,
           count(f.minutes_cell) AS n_minutes,
           count(*) FILTER (WHERE regexp_full_match(
                 trim(regexp_replace(replace(f.minutes_cell, ',', ''), '\s*(min|minutes?)$', '', 'i'), E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(regexp_replace(replace(f.minutes_cell, ',', ''), '\s*(min|minutes?)$', '', 'i'), E' \t\n\r\f\x0B') AS DOUBLE) >= 0)
             AS ok_minutes,
           count(f.charge_cell) AS n_charge,
           count(*) FILTER (WHERE regexp_full_match(trim(regexp_replace(f.charge_cell, '[$,]', '', 'g'), E' \t\n\r\f\x0B'),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS ok_charge
    FROM first_rows f LEFT JOIN parsed_dates d ON d.text = f.date_cell
    GROUP BY f.file_path, f.sheet
),
ratios AS (
    SELECT file_path, sheet,
           list_filter([CASE WHEN n_date > 0 THEN ok_date / n_date END,
                        CASE WHEN n_language > 0 THEN ok_language / n_language END,
                        CASE WHEN n_minutes > 0 THEN ok_minutes / n_minutes END,
                        CASE WHEN n_charge > 0 THEN ok_charge / n_charge END], lambda x: x IS NOT NULL) AS r
    FROM checked
)
SELECT s.file_path, s.sheet, CAST(coalesce(len(r.r), 0) AS INTEGER) AS ratios,
       CASE WHEN coalesce(len(r.r), 0) > 0 THEN list_sum(r.r) / len(r.r) ELSE 0.0 END AS data_confidence
FROM sheet_maps s LEFT JOIN ratios r USING (file_path, sheet)
