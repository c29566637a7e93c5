-- include: run_event_stages
, msgs AS (SELECT * FROM events WHERE kind = 'message'),
workers AS (
    SELECT DISTINCT run_id, agent AS worker FROM msgs
    UNION SELECT DISTINCT run_id, to_agent FROM msgs WHERE to_agent IS NOT NULL
),
counts AS (
    SELECT run_id, agent AS from_agent, to_agent, count(*) AS n FROM msgs
    WHERE to_agent IS NOT NULL GROUP BY ALL
)
SELECT f.run_id, f.worker AS from_agent, t.worker AS to_agent, CAST(coalesce(c.n, 0) AS BIGINT) AS messages
FROM workers f JOIN workers t ON f.run_id = t.run_id
LEFT JOIN counts c ON c.run_id = f.run_id AND c.from_agent = f.worker AND c.to_agent = t.worker
