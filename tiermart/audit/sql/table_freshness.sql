WITH marked AS (
    SELECT *,
        count(*) FILTER (status = 'loaded') OVER (
            PARTITION BY layer, table_name ORDER BY event_time DESC, event_id DESC
        ) AS loads_from_here
    FROM last_table_events
)
SELECT layer, table_name,
    max(snapshot_id) FILTER (status = 'loaded' AND loads_from_here = 1) AS snapshot_id,
    max(event_time) FILTER (status = 'loaded') AS loaded_at,
    count(*) FILTER (status IN ('failed', 'dq_rejected') AND loads_from_here = 0) AS refusals_since,
    ((SELECT epoch_us(max(event_time)) FROM load_events) - epoch_us(loaded_at)) / 3600000000
        AS age_hours
FROM marked GROUP BY layer, table_name
