SELECT run_id, table_name, row_count AS expected, rows_inserted AS actual,
    if(expected IS NULL, 'warning', 'error') AS severity,
    expected IS NULL OR coalesce(expected = actual, false) AS passed
FROM last_table_events e
LEFT JOIN file_manifest m ON m.snapshot_id = e.snapshot_id AND filename = table_name || '.csv'
WHERE layer = 'bronze' AND status = 'loaded'
