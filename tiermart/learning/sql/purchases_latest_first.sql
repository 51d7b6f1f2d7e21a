SELECT customer_unique_id, product_id, freight_value,
    order_purchase_ts < '2024-01-01' AS is_training
FROM sold ORDER BY order_purchase_ts DESC, product_id DESC
