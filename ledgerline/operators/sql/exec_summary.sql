-- include: line_stages
SELECT total_cost, total_minutes, total_minutes / 60.0 AS total_hours, total_calls, first_month,
       last_month, CASE WHEN total_minutes = 0 THEN 0.0 ELSE total_cost / total_minutes END AS cpm,
       vendors, languages
FROM (SELECT coalesce(CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_cost,
             coalesce(CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_minutes,
             CAST(coalesce(sum(Calls), 0) AS BIGINT) AS total_calls,
             min(Month) AS first_month, max(Month) AS last_month,
             CAST(count(DISTINCT Vendor) AS BIGINT) AS vendors,
             CAST(count(DISTINCT Language) AS BIGINT) AS languages
      FROM base)
