-- Builds on: dq_gold_cross
FROM dq_gold_cross WHERE starts_with(check_name, 'transform_null_')
