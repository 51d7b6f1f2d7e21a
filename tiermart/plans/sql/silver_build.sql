-- Builds on: published_items, unreadable_cells
WITH loaded AS (FROM silver_loads WHERE status = 'loaded'),
warned AS (
    SELECT snapshot_id FROM silver_loads WHERE status = 'dq_rejected'
    UNION SELECT snapshot_id FROM loaded NATURAL JOIN unreadable_cells
    WHERE table_name <> 'geolocation'
    UNION SELECT snapshot_id FROM published_items
    WHERE NOT (has_order AND is_catalogued) OR least(price, freight_value) < 0
    UNION SELECT snapshot_id FROM loaded NATURAL JOIN payments_by_version
    WHERE table_name = 'order_payments' AND payment_value < 0
    UNION SELECT snapshot_id FROM loaded NATURAL JOIN reviews_by_version
    WHERE table_name = 'order_reviews' AND review_score NOT IN (1, 2, 3, 4, 5)
)
SELECT snapshot_id, table_name, _snapshot_id AS source_snapshot_id, status,
    if(status = 'loaded', sound_rows, 0) AS rows_inserted,
    CASE
        WHEN bool_or(status = 'failed') OVER (PARTITION BY snapshot_id) THEN 'failed'
        WHEN snapshot_id IN (FROM warned) THEN 'success_with_warnings'
        ELSE 'success'
    END AS run_status
FROM silver_loads
