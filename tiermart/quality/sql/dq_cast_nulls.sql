-- Builds on: unreadable_cells
WITH losses AS (
    SELECT column_name AS lost
    FROM unreadable_cells JOIN current_ids USING (table_name, _snapshot_id)
    WHERE table_name <> 'geolocation'
    UNION ALL SELECT 'geolocation_lat' FROM kept_points WHERE lost_lat
    UNION ALL SELECT 'geolocation_lng' FROM kept_points WHERE lost_lng
)
SELECT table_name, 'cast_nulls_' || typed_name AS check_name, 'warning' AS severity,
    count(lost) AS observed, count(lost) = 0 AS passed, column_name AS bronze_column
FROM cast_columns LEFT JOIN losses ON lost = column_name GROUP BY ALL
