-- Builds on: dq_silver_cross
FROM dq_silver_cross WHERE starts_with(check_name, 'range_')
