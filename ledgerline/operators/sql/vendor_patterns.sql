WITH diff AS (SELECT * FROM mapping_corrections WHERE original_column IS DISTINCT FROM corrected_column),
per_vendor AS (SELECT vendor, CAST(count(*) AS BIGINT) AS correction_count FROM diff GROUP BY vendor),
per_field AS (
    SELECT vendor, field, arg_max(corrected_column, (corrected_at, correction_id)) AS preferred_column,
           list_sort(list(DISTINCT replace(replace(lower(trim(corrected_column, E' \t\n\r\f\x0B')), E'\n', ' '), '.', '')))
             AS learned_headers
    FROM diff WHERE corrected_column IS NOT NULL GROUP BY vendor, field
)
SELECT vendor, field, preferred_column, learned_headers, correction_count FROM per_field JOIN per_vendor USING (vendor)
