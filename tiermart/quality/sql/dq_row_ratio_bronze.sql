-- Builds on: dq_silver_tables
FROM dq_silver_tables WHERE check_name = 'row_count_vs_bronze'
