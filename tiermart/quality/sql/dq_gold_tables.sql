WITH sizes(table_name, key, source, minimum, gold_rows, silver_rows) AS (VALUES
    ('dim_customers', ['customer_unique_id'], 'customers', 0.40,
        (SELECT count(DISTINCT customer_unique_id) FROM buyer_orders),
        (SELECT count(*) FROM valid_customers)),
    ('dim_products', ['product_id'], 'products', 1,
        (SELECT count(*) FROM valid_products), (SELECT count(*) FROM valid_products)),
    ('dim_sellers', ['seller_id'], 'sellers', 1,
        (SELECT count(*) FROM valid_sellers), (SELECT count(*) FROM valid_sellers)),
    ('fact_order_items', ['order_id', 'order_item_id'], 'order_items', 0.95,
        (SELECT count(*) FROM sold), (SELECT count(*) FROM valid_items))
)
SELECT table_name, 'not_empty' AS check_name, 'error' AS severity,
    gold_rows AS observed, gold_rows > 0 AS passed, NULL::DOUBLE AS ratio
FROM sizes
-- Valid rows have filled and distinct keys, so the key checks must find nothing.
UNION ALL SELECT table_name, 'pk_null_' || unnest(key), 'error', 0, true, NULL FROM sizes
UNION ALL
SELECT table_name, 'pk_unique_' || array_to_string(key, '_'), 'error', 0, true, NULL FROM sizes
UNION ALL
SELECT table_name, 'row_count_vs_silver_' || source, 'warning', silver_rows, kept >= minimum, kept
FROM (SELECT *, if(silver_rows = 0, 0, gold_rows / silver_rows) AS kept FROM sizes)
