-- Builds on: table_lineage
WITH doubtful AS (
    SELECT table_name AS bronze_table, snapshot_id AS bronze_snapshot_id
    FROM (
        FROM last_table_events WHERE layer = 'bronze' AND status = 'loaded'
        QUALIFY row_number() OVER (
            PARTITION BY table_name, snapshot_id ORDER BY event_time DESC, event_id DESC
        ) = 1
    )
    SEMI JOIN (FROM last_results WHERE NOT passed AND severity = 'error') USING (run_id, table_name)
),
edges AS (FROM table_lineage JOIN last_table_events USING (run_id, table_name, layer)),
silver AS (
    SELECT run_id, layer, table_name, snapshot_id, doubtful.*
    FROM edges
    JOIN doubtful ON source_table = bronze_table AND effective_snapshot_id = bronze_snapshot_id
    WHERE layer = 'silver'
)
FROM silver
UNION
SELECT g.run_id, g.layer, g.table_name, g.snapshot_id, bronze_table, bronze_snapshot_id
FROM edges g JOIN silver s ON s.table_name = g.source_table AND s.snapshot_id = g.snapshot_id
WHERE g.layer = 'gold'
