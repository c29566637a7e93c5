-- include: line_stages, pvm_stages
, summary AS (
    SELECT period, split_part(period, ' -> ', 2) AS current_month, sum(total_variance) AS total_variance
    FROM pvm GROUP BY period
)
SELECT CAST(count(*) AS BIGINT) AS periods,
       arg_max(period, current_month) AS latest_period,
       arg_max(total_variance, current_month) AS latest_variance,
       coalesce(sum(abs(total_variance)), 0.0) AS abs_variance_total,
       CASE WHEN count(*) >= 1 THEN 'ok' ELSE 'insufficient data' END AS status
FROM summary
