-- include: line_stages
, per_month AS (
    SELECT Month, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost,
           CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(Calls) AS BIGINT) AS calls
    FROM base GROUP BY Month
)
SELECT Month, cost, minutes, calls, CASE WHEN minutes = 0 THEN 0.0 ELSE cost / minutes END AS cpm,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL ELSE (cost - prior) / prior * 100.0 END AS mom_pct
FROM (SELECT *, lag(cost) OVER (ORDER BY Month) AS prior FROM per_month)
