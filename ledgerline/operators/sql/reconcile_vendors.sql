-- include: line_stages, recon_stages, recon_compare
SELECT vendor_key, CAST(round(CAST(calculated AS DECIMAL(24, 6)), 2) AS DOUBLE) AS calculated, minutes, records,
       CAST(round(CAST(billed AS DECIMAL(24, 6)), 2) AS DOUBLE) AS billed,
       CAST(round(CAST(variance AS DECIMAL(24, 6)), 2) AS DOUBLE) AS variance,
       CAST(round(CAST(variance_pct AS DECIMAL(24, 6)), 2) AS DOUBLE) AS variance_pct, status
FROM compared
