-- include: run_event_stages
SELECT run_id,
       CASE WHEN to_agent IS NULL THEN agent || ' (broadcast)' ELSE agent || ' -> ' || to_agent END AS thread,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE badge = 'FLAG') AS BIGINT) AS flags,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM events WHERE kind = 'message' GROUP BY ALL
