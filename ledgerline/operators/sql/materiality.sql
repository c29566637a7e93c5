-- include: line_stages, recon_stages, recon_compare
, totals AS (SELECT coalesce(CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_cost FROM base),
variance AS (SELECT coalesce(sum(abs(calculated - billed)), 0.0) AS total_variance FROM compared),
levels AS (SELECT * FROM (VALUES ('Planning Materiality', 2.0), ('Performance Materiality', 1.5),
                                 ('Trivial Threshold', 0.5)) AS v(threshold_name, pct))
SELECT threshold_name, CAST(pct AS DOUBLE) AS pct, total_cost * pct / 100.0 AS threshold, total_variance,
       CASE WHEN total_variance > total_cost * pct / 100.0 THEN 'EXCEEDED' ELSE 'WITHIN' END AS status
FROM levels, totals, variance WHERE total_cost <> 0
