-- include: run_event_stages
, summary AS (
    SELECT run_id, agent, issues FROM events WHERE kind = 'summary'
    QUALIFY row_number() OVER (PARTITION BY run_id, agent ORDER BY ts DESC, event_id DESC) = 1
)
SELECT run_id, agent, CAST(generate_subscripts(issues, 1) AS INTEGER) AS position, unnest(issues) AS issue
FROM summary
