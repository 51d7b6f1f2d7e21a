WITH timed AS (
    SELECT *, (epoch_us(event_time) - epoch_us(began_at)) / 1000000 AS seconds
    FROM last_table_events JOIN (
        SELECT run_id, table_name, max(event_time) AS began_at
        FROM load_events WHERE status = 'pending' GROUP BY ALL
    ) USING (run_id, table_name)
    WHERE status = 'loaded'
)
SELECT strftime(make_timestamp(epoch_us(event_time)), '%Y-%m') AS year_month, layer, table_name,
    count(*) AS loads, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
    sum(rows_inserted) / nullif(sum(seconds) FILTER (rows_inserted IS NOT NULL), 0)
        AS rows_per_second
FROM timed GROUP BY ALL
