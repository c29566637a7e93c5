-- include: line_stages
SELECT total_calls = 0 AS no_records_error,
       total_calls > 0 AND total_cost = 0 AS zero_cost_warning,
       CASE WHEN total_calls = 0 THEN 'ERROR' WHEN total_calls > 0 AND total_cost = 0 THEN 'WARN'
            ELSE 'OK' END AS status
FROM (SELECT coalesce(sum(Cost), 0.0) AS total_cost, coalesce(sum(Calls), 0) AS total_calls FROM base)
