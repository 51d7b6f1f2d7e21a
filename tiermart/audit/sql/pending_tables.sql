-- Builds on: table_sources
SELECT r.run_id, t.table_name, r.layer, r.snapshot_id, e.status AS last_status
FROM last_run_events r
JOIN table_sources t ON t.layer = r.layer
LEFT JOIN last_table_events e ON e.run_id = r.run_id AND e.table_name = t.table_name
WHERE e.status IS DISTINCT FROM 'loaded'
