-- Builds on: dq_silver_tables, dq_cast_nulls, dq_silver_cross
FROM dq_silver_tables
UNION ALL BY NAME SELECT * EXCLUDE (bronze_column) FROM dq_cast_nulls
UNION ALL BY NAME FROM dq_silver_cross
