SELECT layer, run_id, snapshot_id, start_time
FROM last_run_events
JOIN (SELECT run_id, min(event_time) AS start_time FROM load_events GROUP BY ALL) USING (run_id)
WHERE status = 'ended'
    AND run_id NOT IN (SELECT run_id FROM last_table_events WHERE status = 'failed')
QUALIFY row_number() OVER (PARTITION BY layer ORDER BY start_time DESC, run_id) = 1
