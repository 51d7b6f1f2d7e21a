SELECT *, stratum_size / count(*) OVER (PARTITION BY order_status, year_month) AS weight
FROM (
    SELECT order_id, order_status, year_month, count(*) OVER stratum AS stratum_size
    FROM valid_orders
    WINDOW stratum AS (PARTITION BY order_status, year_month)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(order_id)) <= 20
)
