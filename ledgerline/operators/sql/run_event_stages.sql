-- One row per event_id of the run log.
events AS (SELECT * FROM run_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts) = 1)
