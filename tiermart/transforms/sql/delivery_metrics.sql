SELECT order_id, days_to_deliver, days_delivery_vs_estimate, delivered_on_time FROM valid_orders
