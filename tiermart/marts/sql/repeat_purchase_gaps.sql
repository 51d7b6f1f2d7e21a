WITH numbered AS (
    SELECT order_id, customer_unique_id, order_purchase_date AS bought,
        (row_number() OVER history)::INT AS order_number,
        (order_purchase_date - lag(order_purchase_date) OVER history)::INT AS days_since_previous,
        customer_state <> lag(customer_state) OVER history AS changed_state
    FROM buyer_orders
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id)
)
SELECT n.* EXCLUDE (bought), count(e.order_id) AS orders_prior_90d
FROM numbered n
LEFT JOIN numbered e ON e.customer_unique_id = n.customer_unique_id
    AND e.order_number < n.order_number AND e.bought >= n.bought - 90
GROUP BY ALL
