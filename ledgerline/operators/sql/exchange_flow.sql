-- include: run_event_stages
SELECT run_id, agent AS from_agent, to_agent,
       CAST(sum(greatest(coalesce(records, 1), 1)) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS messages
FROM events WHERE kind = 'message' AND to_agent IS NOT NULL GROUP BY ALL
