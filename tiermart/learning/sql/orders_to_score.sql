SELECT order_id, NOT delivered_on_time AS was_late
FROM valid_orders WHERE order_purchase_ts >= '2024-01-01'
