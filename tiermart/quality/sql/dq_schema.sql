-- Builds on: dq_suite_bronze
SELECT * EXCLUDE (null_rate) FROM dq_suite_bronze WHERE check_name = 'schema'
