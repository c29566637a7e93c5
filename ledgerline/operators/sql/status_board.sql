-- include: run_event_stages
, workers AS (SELECT DISTINCT run_id, agent FROM events),
sent AS (
    SELECT run_id, agent, count(*) AS exchanges, count(*) FILTER (WHERE badge = 'FLAG') AS flags,
           arg_max_null(message, (ts, event_id)) AS last_message
    FROM events WHERE kind = 'message' GROUP BY ALL
)
SELECT w.run_id, w.agent, CASE WHEN coalesce(s.exchanges, 0) > 0 THEN 'complete' ELSE 'idle' END AS status,
       CAST(coalesce(s.exchanges, 0) AS BIGINT) AS exchanges, CAST(coalesce(s.flags, 0) AS BIGINT) AS flags,
       s.last_message
FROM workers w LEFT JOIN sent s USING (run_id, agent)
