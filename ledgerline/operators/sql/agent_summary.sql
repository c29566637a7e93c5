-- include: run_event_stages
SELECT run_id, agent, details['status'] AS status, issues, ts AT TIME ZONE 'UTC' AS ts
FROM events WHERE kind = 'summary'
QUALIFY row_number() OVER (PARTITION BY run_id, agent ORDER BY ts DESC, event_id DESC) = 1
