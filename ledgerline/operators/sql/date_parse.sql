-- Dates parsed from the distinct date cells by the fixed format list.
, date_texts AS (SELECT DISTINCT date_cell AS text FROM mapped_rows WHERE date_cell IS NOT NULL),
date_tokens AS (SELECT text, trim(split_part(text, ' ', 1), E' \t\n\r\f\x0B') AS t FROM date_texts),
parsed_dates AS (
    SELECT text,
           CASE
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(t || '-01' AS DATE)
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
                 split_part(t, '-', 1) || '-' || lpad(split_part(t, '-', 2), 2, '0') || '-' || lpad(split_part(t, '-', 3), 2, '0') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(
                 split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN TRY_CAST(
                 split_part(t, '/', 1) || '-' || lpad(split_part(t, '/', 2), 2, '0') || '-' || lpad(split_part(t, '/', 3), 2, '0') AS DATE)
             WHEN regexp_full_match(t, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
                  AND list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                    lower(split_part(t, '-', 2))) > 0 THEN TRY_CAST(
                 CAST(CASE WHEN CAST(split_part(t, '-', 3) AS INTEGER) < 69 THEN 2000 ELSE 1900 END
                      + CAST(split_part(t, '-', 3) AS INTEGER) AS VARCHAR)
                 || '-' || lpad(CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                                   lower(split_part(t, '-', 2))) AS VARCHAR), 2, '0')
                 || '-' || lpad(split_part(t, '-', 1), 2, '0') AS DATE)
           END AS parsed
    FROM date_tokens
)
