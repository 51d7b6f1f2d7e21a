SELECT customer_unique_id,
    last(customer_city ORDER BY order_purchase_ts, order_id) AS customer_city,
    last(customer_state ORDER BY order_purchase_ts, order_id) AS customer_state,
    min(order_purchase_date) AS first_order_date, max(order_purchase_date) AS last_order_date,
    count(DISTINCT order_id)::INT AS total_orders
FROM buyer_orders GROUP BY ALL
