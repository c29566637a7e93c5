-- Per-vendor comparison of clean line totals with billed totals (unrounded).
, calc AS (
    SELECT replace(split_part(split_part(regexp_extract(source_file, '[^/]*$'), ' ', 1), '-', 1), '_', '') AS vendor_key,
           CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS calculated,
           CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(count(*) AS BIGINT) AS records
    FROM clean GROUP BY 1
),
comparison AS (
    SELECT calc.vendor_key, calculated, minutes, records, coalesce(b.billed, 0.0) AS billed,
           calculated - coalesce(b.billed, 0.0) AS variance,
           CASE WHEN coalesce(b.billed, 0.0) > 0 THEN (calculated - b.billed) / b.billed * 100.0 ELSE 0.0 END AS variance_pct
    FROM calc LEFT JOIN billed b USING (vendor_key)
),
compared AS (
    SELECT *, CASE WHEN billed = 0 THEN 'NO_INVOICE_FOUND' WHEN abs(variance_pct) > 2.0 THEN 'DISCREPANCY'
                   ELSE 'MATCH' END AS status
    FROM comparison
)
