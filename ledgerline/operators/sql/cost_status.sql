-- include: line_stages
SELECT line_id,
       CASE WHEN minutes > 0 AND charge = 0 THEN 'MISSING' ELSE 'FROM_FILE' END AS cost_status,
       CASE WHEN minutes > 0 AND charge = 0 THEN 0.5 ELSE 1.0 END AS confidence_score
FROM std
