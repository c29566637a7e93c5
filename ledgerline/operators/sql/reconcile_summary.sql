-- include: line_stages, recon_stages, recon_compare
SELECT CASE WHEN coalesce(bool_or(status <> 'MATCH'), false) THEN 'ALERT' ELSE 'OK' END AS overall,
       coalesce(sum(abs(calculated - billed)), 0.0) AS total_variance, CAST(count(*) AS BIGINT) AS vendors,
       CAST(count(*) FILTER (WHERE status = 'NO_INVOICE_FOUND') AS BIGINT) AS vendors_missing,
       CAST(count(*) FILTER (WHERE status = 'DISCREPANCY') AS BIGINT) AS vendors_discrepant
FROM compared
