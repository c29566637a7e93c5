-- include: run_event_stages
, agg AS (
    SELECT run_id, action AS stage,
           min(ts) FILTER (WHERE kind = 'stage_start') AS started,
           max(ts) FILTER (WHERE kind = 'stage_end') AS ended,
           count(*) FILTER (WHERE kind = 'stage_end') AS ends
    FROM events WHERE kind IN ('stage_start', 'stage_end') GROUP BY run_id, action
),
last_end AS (
    SELECT run_id, action AS stage, details['status'] AS status FROM events WHERE kind = 'stage_end'
    QUALIFY row_number() OVER (PARTITION BY run_id, action ORDER BY ts DESC, event_id DESC) = 1
)
SELECT agg.run_id, agg.stage, started AT TIME ZONE 'UTC' AS started, ended AT TIME ZONE 'UTC' AS ended,
       CASE WHEN ended IS NULL THEN NULL
            ELSE (epoch_us(ended) - epoch_us(started)) / 1000000.0 END AS seconds,
       CASE WHEN ends = 0 THEN 'running' ELSE last_end.status END AS status
FROM agg LEFT JOIN last_end USING (run_id, stage)
WHERE started IS NOT NULL
