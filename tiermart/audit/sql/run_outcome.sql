WITH runs AS (
    SELECT run_id, r.layer, r.status AS last_status,
        count(*) FILTER (t.status = 'loaded')::INT AS tables_loaded,
        count(*) FILTER (t.status = 'failed')::INT AS tables_failed,
        count(*) FILTER (t.status = 'dq_rejected')::INT AS tables_rejected,
        coalesce(sum(t.rows_inserted) FILTER (t.status = 'loaded'), 0)::BIGINT AS total_rows,
        coalesce(
            string_agg(t.table_name, ',' ORDER BY t.table_name) FILTER (t.status = 'failed'),
            string_agg(t.table_name, ',' ORDER BY t.table_name) FILTER (t.status = 'dq_rejected')
        ) AS problem_tables
    FROM last_run_events r LEFT JOIN last_table_events t USING (run_id) GROUP BY ALL
),
failures AS (
    SELECT run_id, count(*) AS failures FROM last_results
    WHERE NOT passed AND (severity = 'error' OR starts_with(check_name, 'cast_nulls_'))
    GROUP BY ALL
)
SELECT run_id, layer, tables_loaded, tables_failed, tables_rejected, total_rows,
    coalesce(failures, 0)::INT AS failed_checks,
    CASE
        WHEN last_status <> 'ended' THEN 'started'
        WHEN tables_failed > 0 THEN 'failed'
        WHEN tables_rejected + failed_checks > 0 THEN 'success_with_warnings'
        ELSE 'success'
    END AS status,
    problem_tables, status NOT IN ('started', 'success') AS alert
FROM runs LEFT JOIN failures USING (run_id)
