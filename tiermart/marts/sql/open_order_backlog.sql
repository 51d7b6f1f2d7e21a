WITH awaited AS (FROM buyer_orders WHERE order_status NOT IN ('canceled', 'unavailable')),
grid AS (
    SELECT customer_state,
        unnest((
            SELECT
                generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY)
            FROM awaited
        ))::DATE AS date_key
    FROM (SELECT DISTINCT customer_state FROM awaited)
)
SELECT g.customer_state, date_key, count(order_id) AS open_orders,
    count(*) FILTER (estimated_delivery_at::DATE < date_key) AS overdue_orders
FROM grid g
LEFT JOIN awaited a ON a.customer_state = g.customer_state AND order_purchase_date <= date_key
    AND coalesce(delivered_customer_at::DATE, 'infinity'::DATE) > date_key
GROUP BY ALL
