-- Builds on: dim_dates
WITH grid AS (
    SELECT date_key, unnest((SELECT list(DISTINCT customer_state) FROM sold)) AS state
    FROM dim_dates
),
daily AS (
    SELECT state AS customer_state, date_key, count(DISTINCT order_id) AS order_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM grid LEFT JOIN sold ON customer_state = state AND order_purchase_date = date_key
    GROUP BY state, date_key
)
SELECT *,
    (sum(revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER days)::DECIMAL(22, 2) AS revenue_to_date
FROM daily
WINDOW days AS (PARTITION BY customer_state ORDER BY date_key)
