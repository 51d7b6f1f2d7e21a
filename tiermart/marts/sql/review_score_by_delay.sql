-- Builds on: latest_review
SELECT days_delivery_vs_estimate AS delay_days, count(*) AS order_count,
    count(review_score) AS reviewed_orders, avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score < 3) / nullif(count(review_score), 0) AS low_score_share
FROM valid_orders LEFT JOIN latest_review USING (order_id) GROUP BY ALL
