SELECT order_id, order_item_id, freight_value FROM sold WHERE order_purchase_ts >= '2024-01-01'
