-- include: run_event_stages
SELECT event_id, run_id, ts AT TIME ZONE 'UTC' AS ts, agent AS from_agent, coalesce(to_agent, 'Team') AS to_agent,
       substring(message, 1, 120) AS message, action AS decision, badge, confidence, dollar_impact
FROM events WHERE kind = 'message'
