-- include: line_stages
SELECT line_id, CAST(copies AS BIGINT) AS copies FROM surv
