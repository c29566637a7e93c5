-- include: line_stages
SELECT coalesce(CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_cost,
       coalesce(CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_minutes,
       CAST(coalesce(sum(Calls), 0) AS BIGINT) AS total_calls
FROM base
