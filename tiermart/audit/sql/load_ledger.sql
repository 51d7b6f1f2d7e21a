WITH events AS (SELECT DISTINCT * FROM load_events)
SELECT run_id, table_name, snapshot_id, layer, status, rows_inserted, message,
    min(event_time) OVER work AS opened_at, event_time AS updated_at,
    count(*) FILTER (status NOT IN ('started', 'pending')) OVER work AS attempts
FROM events
WINDOW work AS (PARTITION BY run_id, table_name)
QUALIFY row_number() OVER (work ORDER BY event_time DESC, event_id DESC) = 1
