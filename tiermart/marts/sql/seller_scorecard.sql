-- Builds on: latest_review
WITH scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN latest_review USING (order_id)
    GROUP BY ALL
),
cards AS (
    SELECT seller_id, seller_state,
        count(order_id) AS item_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_unique_id) AS buyer_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
        count(*) FILTER (delivered_carrier_at > shipping_limit_date) AS late_handovers
    FROM valid_sellers LEFT JOIN sold USING (seller_id) GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC))::INT AS state_rank
FROM cards LEFT JOIN scores USING (seller_id)
