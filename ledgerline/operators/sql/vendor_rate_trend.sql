-- include: line_stages
, sums AS (
    SELECT Month, Vendor, Modality, CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost
    FROM base GROUP BY Month, Vendor, Modality
),
cpms AS (SELECT *, CASE WHEN minutes <> 0 THEN cost / minutes ELSE 0.0 END AS cpm FROM sums),
priors AS (SELECT *, lag(cpm) OVER (PARTITION BY Vendor, Modality ORDER BY Month) AS prior_cpm FROM cpms)
SELECT Month, Vendor, Modality, minutes, cost, cpm, prior_cpm,
       CASE WHEN prior_cpm IS NULL OR prior_cpm = 0 THEN NULL ELSE (cpm - prior_cpm) / prior_cpm * 100.0 END AS cpm_change_pct
FROM priors
