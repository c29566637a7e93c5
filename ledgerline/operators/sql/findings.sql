-- include: run_event_stages
SELECT event_id, run_id, agent, ts AT TIME ZONE 'UTC' AS ts, action, severity,
       CAST(CASE severity WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 WHEN 'info' THEN 3
                          WHEN 'success' THEN 4 ELSE 5 END AS INTEGER) AS severity_rank,
       reference, dollar_impact
FROM events WHERE kind = 'finding'
