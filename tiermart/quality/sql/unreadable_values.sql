-- Builds on: unreadable_cells
SELECT table_name, column_name, raw_value, target_type,
    count(*) AS occurrences, count(DISTINCT _snapshot_id) AS snapshots
FROM unreadable_cells GROUP BY ALL
