SELECT snapshot_id, filename, lag(snapshot_id) OVER history AS previous_snapshot_id,
    row_number() OVER history = 1 OR file_hash IS DISTINCT FROM lag(file_hash) OVER history
        AS changed
FROM file_manifest
WINDOW history AS (PARTITION BY filename ORDER BY created_at, snapshot_id)
