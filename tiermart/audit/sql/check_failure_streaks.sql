WITH numbered AS (
    SELECT c.*, r.layer,
        row_number() OVER history AS position, lead(checked_at) OVER history AS next_at
    FROM last_results c JOIN last_run_events r USING (run_id)
    WINDOW history AS (PARTITION BY r.layer, c.table_name, check_name ORDER BY checked_at, check_id)
),
failures AS (
    SELECT *,
        position - row_number() OVER (PARTITION BY layer, table_name, check_name ORDER BY position)
            AS island
    FROM numbered WHERE NOT passed
)
SELECT layer, table_name, check_name,
    (row_number() OVER (PARTITION BY layer, table_name, check_name ORDER BY island))::INT AS streak,
    count(*) AS failed_runs, min(checked_at) AS first_failed_at, max(checked_at) AS last_failed_at,
    last(next_at ORDER BY position) AS recovered_at
FROM failures GROUP BY layer, table_name, check_name, island
