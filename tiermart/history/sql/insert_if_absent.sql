SELECT order_id, order_status, order_purchase_ts, delivered_customer_at,
    _snapshot_id AS first_snapshot_id
FROM orders_by_version JOIN versions USING (_snapshot_id)
WHERE table_name = 'orders'
QUALIFY position = min(position) OVER (PARTITION BY order_id)
