-- include: run_event_stages
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY ts, event_id) AS INTEGER) AS position,
       event_id, severity, action, reference, dollar_impact
FROM events WHERE kind = 'finding' AND severity IN ('warning', 'critical')
