-- include: line_stages
, per_vendor AS (
    SELECT Vendor, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost,
           CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(Calls) AS BIGINT) AS calls
    FROM base GROUP BY Vendor
)
SELECT Vendor, cost, minutes, calls,
       CASE WHEN t.total = 0 THEN 0.0 ELSE cost / t.total * 100.0 END AS pct_of_cost
FROM per_vendor CROSS JOIN (SELECT sum(cost) AS total FROM per_vendor) t
