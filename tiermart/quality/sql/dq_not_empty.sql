-- Builds on: dq_silver_tables
SELECT * EXCLUDE (ratio) FROM dq_silver_tables WHERE check_name = 'not_empty'
