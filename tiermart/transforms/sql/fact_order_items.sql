-- Builds on: dominant_payment, latest_review
SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id, order_purchase_date,
    order_status, price, freight_value, try_cast(amount AS DECIMAL(12, 2)) AS total_value,
    payment_type, payment_installments, review_score,
    order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at,
    days_to_deliver, days_delivery_vs_estimate, delivered_on_time
FROM sold LEFT JOIN dominant_payment USING (order_id) LEFT JOIN latest_review USING (order_id)
