-- Builds on: dq_gold_tables, dq_gold_cross
FROM dq_gold_tables UNION ALL BY NAME FROM dq_gold_cross
