SELECT order_id, payment_sequential, customer_unique_id, order_purchase_date,
    payment_type, payment_installments, payment_value, order_paid,
    payment_value::DOUBLE / nullif(order_paid, 0)::DOUBLE AS share_of_order,
    payment_type = first(payment_type) OVER (
        PARTITION BY order_id ORDER BY type_paid DESC, payment_type
    ) AS is_top_type
FROM (
    SELECT *,
        (sum(payment_value) OVER (PARTITION BY order_id))::DECIMAL(22, 2) AS order_paid,
        sum(payment_value) OVER (PARTITION BY order_id, payment_type) AS type_paid
    FROM valid_payments JOIN buyer_orders USING (order_id)
)
