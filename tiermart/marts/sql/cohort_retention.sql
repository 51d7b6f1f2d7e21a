WITH purchases AS (
    SELECT customer_unique_id, date_trunc('month', order_purchase_date) AS month,
        min(month) OVER (PARTITION BY customer_unique_id) AS first_month
    FROM buyer_orders
),
grid AS (
    SELECT first_month, count(DISTINCT customer_unique_id) AS cohort_size,
        unnest(range(date_diff('month', first_month, (SELECT max(month) FROM purchases)) + 1))::INT
            AS months_since
    FROM purchases GROUP BY first_month
)
SELECT strftime(g.first_month, '%Y-%m') AS cohort, months_since, cohort_size,
    count(DISTINCT customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention
FROM grid g
LEFT JOIN purchases p
    ON p.first_month = g.first_month AND date_diff('month', p.first_month, p.month) = months_since
GROUP BY g.first_month, months_since, cohort_size
