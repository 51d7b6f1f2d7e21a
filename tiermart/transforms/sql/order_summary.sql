-- Builds on: dominant_payment, latest_review
SELECT order_id, count(order_item_id) AS item_count, count(DISTINCT seller_id) AS seller_count,
    coalesce(sum(price + freight_value), 0)::DECIMAL(22, 2) AS order_value,
    payment_type, payment_installments, review_score,
    days_to_deliver, days_delivery_vs_estimate, delivered_on_time
FROM valid_orders
LEFT JOIN valid_items USING (order_id)
LEFT JOIN dominant_payment USING (order_id)
LEFT JOIN latest_review USING (order_id)
GROUP BY ALL
