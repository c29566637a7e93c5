-- include: run_event_stages
SELECT run_id, action AS metric, arg_max_null(dollar_impact, (ts, event_id)) AS value,
       CAST(count(*) AS BIGINT) AS updates
FROM events WHERE kind = 'metric' GROUP BY run_id, action
