-- Builds on: table_sources, effective_snapshot
SELECT run_id, table_name, source_table, layer,
    if(layer = 'gold', e.snapshot_id, effective_snapshot_id) AS effective_snapshot_id
FROM (
    SELECT *, unnest(sources) AS source_table
    FROM last_table_events JOIN table_sources USING (layer, table_name) WHERE status = 'loaded'
) e
LEFT JOIN effective_snapshot s
    ON s.snapshot_id = e.snapshot_id AND filename = source_table || '.csv'
