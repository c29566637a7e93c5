-- include: line_stages
, per_class AS (
    SELECT Modality, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost,
           CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(Calls) AS BIGINT) AS calls
    FROM base GROUP BY Modality
)
SELECT Modality, cost, minutes, calls,
       CASE WHEN t.c = 0 THEN 0.0 ELSE cost / t.c * 100.0 END AS pct_cost,
       CASE WHEN t.m = 0 THEN 0.0 ELSE minutes / t.m * 100.0 END AS pct_minutes,
       CASE WHEN minutes > 0 THEN cost / minutes ELSE 0.0 END AS cpm
FROM per_class CROSS JOIN (SELECT sum(cost) AS c, sum(minutes) AS m FROM per_class) t
