-- Builds on: candidate_keys
WITH per_table AS (
    SELECT k.*, coalesce(row_count, 0) AS bronze_rows, coalesce(candidates / row_count, 0) AS kept
    FROM candidate_keys k LEFT JOIN (FROM versions WHERE is_current) USING (table_name)
    WHERE column_name = key[1]
)
SELECT table_name, 'not_empty' AS check_name, 'error' AS severity,
    candidates AS observed, candidates > 0 AS passed, NULL::DOUBLE AS ratio
FROM per_table
UNION ALL
SELECT table_name, 'pk_null_' || column_name, 'error', nulls, nulls = 0, NULL
FROM candidate_keys WHERE list_contains(key, column_name)
UNION ALL
SELECT table_name, 'pk_unique_' || array_to_string(key, '_'), 'error',
    candidates - distinct_keys, candidates = distinct_keys, NULL
FROM per_table
UNION ALL
SELECT table_name, 'row_count_vs_bronze', 'error',
    bronze_rows, kept >= if(table_name = 'geolocation', 0.5, 1), kept
FROM per_table
