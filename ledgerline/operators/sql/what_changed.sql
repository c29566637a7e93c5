-- include: line_stages
, per_month AS (
    SELECT Month, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost FROM base GROUP BY Month
),
ranked AS (SELECT *, row_number() OVER (ORDER BY Month DESC) AS rn FROM per_month),
pick AS (
    SELECT max(CASE WHEN rn = 1 THEN Month END) AS latest_month,
           max(CASE WHEN rn = 2 THEN Month END) AS prior_month,
           max(CASE WHEN rn = 1 THEN cost END) AS latest_cost,
           max(CASE WHEN rn = 2 THEN cost END) AS prior_cost
    FROM ranked
)
SELECT latest_month, prior_month, latest_cost, prior_cost, latest_cost - prior_cost AS delta,
       CASE WHEN latest_cost - prior_cost >= 0 THEN 'increased'
            WHEN latest_cost - prior_cost < 0 THEN 'decreased' END AS direction,
       CASE WHEN prior_cost IS NULL OR prior_cost = 0 THEN NULL
            ELSE (latest_cost - prior_cost) / prior_cost * 100.0 END AS pct
FROM pick
