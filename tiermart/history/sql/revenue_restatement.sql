WITH used AS (FROM versions WHERE table_name IN ('order_items', 'orders', 'customers')),
snapshots AS (
    SELECT _snapshot_id AS snapshot_id, max(loaded_at) AS cutoff,
        row_number() OVER (ORDER BY cutoff, snapshot_id) AS step
    FROM used GROUP BY _snapshot_id
),
as_of AS (
    SELECT step, table_name, last(_snapshot_id ORDER BY position) AS _snapshot_id
    FROM snapshots JOIN used ON loaded_at <= cutoff GROUP BY ALL
),
months AS (
    SELECT step, strftime(order_purchase_ts, '%Y-%m') AS year_month,
        count(*) AS items, sum(price + freight_value) AS amount
    FROM (FROM items_by_version NATURAL JOIN as_of WHERE table_name = 'order_items')
    JOIN (FROM orders_by_version NATURAL JOIN as_of WHERE table_name = 'orders')
        USING (step, order_id)
    JOIN (FROM customers_by_version NATURAL JOIN as_of WHERE table_name = 'customers')
        USING (step, customer_id)
    GROUP BY ALL
)
SELECT snapshot_id, coalesce(n.year_month, o.year_month) AS year_month,
    coalesce(n.items, 0) AS item_count, coalesce(n.amount, 0)::DECIMAL(22, 2) AS revenue,
    (revenue - coalesce(o.amount, 0))::DECIMAL(22, 2) AS revenue_change
FROM months o
FULL JOIN months n ON n.step = o.step + 1 AND n.year_month = o.year_month
JOIN snapshots s ON s.step = coalesce(n.step, o.step + 1)
