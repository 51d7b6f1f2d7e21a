-- Builds on: dq_gold_tables
FROM dq_gold_tables WHERE starts_with(check_name, 'row_count_vs_silver_')
