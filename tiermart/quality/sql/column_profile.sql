-- Builds on: raw_cells
SELECT table_name, _snapshot_id AS snapshot_id, column_name, count(*) AS row_count,
    count(*) - count(raw_value) AS null_count,
    count(*) FILTER (trim(raw_value, ' ') = '') AS empty_count,
    count(DISTINCT raw_value) AS distinct_count,
    min(length(raw_value))::INT AS min_length, max(length(raw_value))::INT AS max_length
FROM raw_cells GROUP BY ALL
