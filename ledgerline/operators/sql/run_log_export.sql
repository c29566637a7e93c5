-- include: run_event_stages
SELECT event_id, run_id, ts AT TIME ZONE 'UTC' AS ts, agent, kind, action, to_agent, msg_type, badge, severity, confidence,
       dollar_impact, records, reference, message, issues, details
FROM events
