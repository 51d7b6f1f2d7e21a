-- Builds on: dominant_payment, latest_review
SELECT year_month, payment_type, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    avg(review_score) AS avg_review_score, avg(delivered_on_time::INT) AS on_time_share
FROM sold LEFT JOIN dominant_payment USING (order_id) LEFT JOIN latest_review USING (order_id)
GROUP BY ALL
