-- Builds on: dq_silver_cross
FROM dq_silver_cross WHERE check_name = 'timestamp_order'
