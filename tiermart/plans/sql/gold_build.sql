-- Builds on: published_items
WITH good AS (
    SELECT snapshot_id, step, table_name, _snapshot_id, sound_rows FROM silver_loads
    QUALIFY NOT bool_or(status = 'failed') OVER (PARTITION BY snapshot_id)
),
good_orders AS (FROM orders_by_version NATURAL JOIN good WHERE table_name = 'orders'),
fact AS (FROM published_items WHERE is_sold),
new_days AS (
    FROM (
        SELECT snapshot_id, step, unnest(generate_series(
            min(order_purchase_ts)::DATE, max(order_purchase_ts)::DATE, INTERVAL 1 DAY
        )) AS day
        FROM good_orders GROUP BY snapshot_id, step
    )
    QUALIFY step = min(step) OVER (PARTITION BY day)
),
built(snapshot_id, table_name, row_count, overflows) AS (
    SELECT snapshot_id, 'dim_dates', count(*), false FROM new_days GROUP BY ALL
    UNION ALL
    SELECT snapshot_id, 'dim_customers', count(DISTINCT customer_unique_id), false
    FROM (FROM customers_by_version NATURAL JOIN good WHERE table_name = 'customers')
    JOIN good_orders USING (snapshot_id, customer_id) GROUP BY ALL
    UNION ALL
    SELECT snapshot_id, 'dim_products', count(*), bool_or(
        product_length_cm::HUGEINT * product_height_cm * product_width_cm
            NOT BETWEEN -2147483648 AND 2147483647
    )
    FROM products_by_version NATURAL JOIN good WHERE table_name = 'products' GROUP BY ALL
    UNION ALL SELECT snapshot_id, 'dim_sellers', sound_rows, false FROM good
    WHERE table_name = 'sellers'
    UNION ALL
    SELECT snapshot_id, 'fact_order_items', count(*), max(abs(price + freight_value)) >= 10000000000
    FROM fact GROUP BY ALL
),
loads AS (
    SELECT snapshot_id, table_name, row_count,
        CASE
            WHEN overflows THEN 'failed'
            WHEN row_count IS NULL AND table_name <> 'dim_dates' THEN 'dq_rejected'
            ELSE 'loaded'
        END AS status
    FROM (
        SELECT snapshot_id, unnest([
            'dim_dates', 'dim_customers', 'dim_products', 'dim_sellers', 'fact_order_items'
        ]) AS table_name
        FROM (SELECT DISTINCT snapshot_id FROM good)
    ) LEFT JOIN built USING (snapshot_id, table_name)
),
scores AS (
    SELECT snapshot_id, order_id,
        first(review_score ORDER BY review_answer_ts DESC, review_id) AS score
    FROM reviews_by_version NATURAL JOIN good WHERE table_name = 'order_reviews' GROUP BY ALL
),
warned AS (
    SELECT snapshot_id FROM loads WHERE status = 'dq_rejected'
    UNION SELECT snapshot_id FROM fact LEFT JOIN scores USING (snapshot_id, order_id)
    WHERE NOT is_catalogued OR least(price, freight_value) < 0 OR score NOT IN (1, 2, 3, 4, 5)
)
SELECT snapshot_id, table_name, status,
    if(status = 'loaded', coalesce(row_count, 0), 0) AS rows_inserted,
    CASE
        WHEN bool_or(status = 'failed') OVER (PARTITION BY snapshot_id) THEN 'failed'
        WHEN snapshot_id IN (FROM warned) THEN 'success_with_warnings'
        ELSE 'success'
    END AS run_status
FROM loads
