-- include: line_stages
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE charge > 0) AS BIGINT) AS with_cost,
       CAST(count(*) FILTER (WHERE charge <= 0 AND minutes > 0) AS BIGINT) AS missing_cost,
       CAST(count(DISTINCT CASE WHEN charge <= 0 AND minutes > 0 THEN vendor END) AS BIGINT) AS vendors_missing_cost,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE charge > 0) / count(*) * 100.0 END AS coverage_pct,
       CAST(0 AS BIGINT) AS imputed
FROM std
