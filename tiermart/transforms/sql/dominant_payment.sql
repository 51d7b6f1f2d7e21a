SELECT order_id,
    first(payment_type ORDER BY payment_value DESC, payment_sequential) AS payment_type,
    max(payment_installments) AS payment_installments
FROM valid_payments GROUP BY ALL
