-- For every snapshot, numbered by step, the version of each table that was delivered by then.
WITH snapshots AS (
    SELECT _snapshot_id AS snapshot_id, max(loaded_at) AS cutoff,
        row_number() OVER (ORDER BY cutoff, snapshot_id) AS step
    FROM versions GROUP BY _snapshot_id
)
SELECT snapshot_id, step, table_name, _snapshot_id, row_count
FROM snapshots JOIN versions ON loaded_at <= cutoff
QUALIFY position = max(position) OVER (PARTITION BY snapshot_id, table_name)
