-- Builds on: candidate_keys
SELECT *, max(violations) OVER (PARTITION BY table_name) > 0 AS table_fails FROM (
    SELECT table_name, 'not_null_' || column_name AS constraint_name, nulls AS violations
    FROM candidate_keys
    UNION ALL
    SELECT table_name, 'length_' || state, long_states FROM candidate_keys WHERE column_name = state
    UNION ALL
    SELECT table_name, 'primary_key', filled_keys - distinct_filled_keys
    FROM candidate_keys WHERE column_name = key[1]
)
