-- Builds on: silver_build, gold_build
WITH retained AS (
    SELECT arg_max(snapshot_id, step) AS snapshot_id FROM tables_as_of
    UNION SELECT arg_max(snapshot_id, step) FROM tables_as_of SEMI JOIN gold_build USING (snapshot_id)
),
held(layer, table_name, snapshot_id, rows_before) AS (
    SELECT 'bronze', table_name, _snapshot_id, row_count FROM versions
    UNION ALL SELECT 'silver', table_name, snapshot_id, rows_inserted FROM silver_build
    UNION ALL SELECT 'gold', table_name, snapshot_id, rows_inserted FROM gold_build
)
SELECT layer, table_name, snapshot_id,
    CASE WHEN is_retained THEN 'kept' WHEN is_read THEN 'pinned' ELSE 'expired' END AS action,
    rows_before, if(action = 'expired', 0, rows_before) AS rows_after
FROM (
    SELECT *, snapshot_id IN (FROM retained) AS is_retained,
        layer = 'bronze' AND EXISTS (
            FROM tables_as_of t SEMI JOIN retained USING (snapshot_id)
            WHERE t.table_name = held.table_name AND t._snapshot_id = held.snapshot_id
        ) AS is_read
    FROM held WHERE rows_before > 0 AND table_name <> 'dim_dates'
)
