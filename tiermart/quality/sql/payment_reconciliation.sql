SELECT order_id, sum(cost)::DECIMAL(22, 2) AS billed, sum(payment_value)::DECIMAL(22, 2) AS paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(22, 2) AS difference,
    CASE
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        ELSE ['underpaid', 'matched', 'overpaid'][sign(difference)::INT + 2]
    END AS verdict
FROM (
    SELECT order_id, price + freight_value AS cost FROM valid_items
    UNION ALL BY NAME SELECT order_id, payment_value FROM valid_payments
)
GROUP BY order_id
