SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_unique_id,
        ((SELECT max(order_purchase_date) FROM sold) - max(order_purchase_date))::INT
            AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(amount)::DECIMAL(22, 2) AS monetary
    FROM sold GROUP BY customer_unique_id
)
