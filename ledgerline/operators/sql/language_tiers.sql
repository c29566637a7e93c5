-- include: line_stages
, per_language AS (
    SELECT Language, CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost
    FROM base GROUP BY Language
),
shared AS (
    SELECT Language, minutes, cost,
           CASE WHEN t.m = 0 THEN 0.0 ELSE minutes / t.m * 100.0 END AS share_pct
    FROM per_language CROSS JOIN (SELECT sum(minutes) AS m FROM per_language) t
)
SELECT Language, minutes, cost, share_pct,
       CASE WHEN share_pct >= 5 THEN 'tier1' WHEN share_pct >= 1 THEN 'tier2' ELSE 'rare' END AS tier,
       CASE WHEN minutes > 0 THEN cost / minutes ELSE 0.0 END AS cpm
FROM shared
