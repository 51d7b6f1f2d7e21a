WITH pointers(table_name, column_name, parent, missing_key) AS (
    SELECT 'order_items', 'order_id', 'orders', order_id FROM valid_items
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM valid_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id FROM valid_items
    UNION ALL SELECT 'order_reviews', 'order_id', 'orders', order_id FROM valid_reviews
    UNION ALL SELECT 'order_payments', 'order_id', 'orders', order_id FROM valid_payments
    UNION ALL SELECT 'orders', 'customer_id', 'customers', customer_id FROM valid_orders
),
valid_keys(parent, missing_key) AS (
    SELECT 'orders', order_id FROM valid_orders
    UNION ALL SELECT 'products', product_id FROM valid_products
    UNION ALL SELECT 'sellers', seller_id FROM valid_sellers
    UNION ALL SELECT 'customers', customer_id FROM valid_customers
),
raw_keys(table_name, id, _snapshot_id) AS (
    SELECT 'orders', order_id, _snapshot_id FROM raw_orders
    UNION ALL SELECT 'products', product_id, _snapshot_id FROM raw_products
    UNION ALL SELECT 'sellers', seller_id, _snapshot_id FROM raw_sellers
    UNION ALL SELECT 'customers', customer_id, _snapshot_id FROM raw_customers
),
causes(parent, missing_key, known_cause) AS (
    SELECT table_name, id, if(bool_or(is_current), 'invalid', 'removed')
    FROM raw_keys JOIN versions USING (table_name, _snapshot_id) GROUP BY ALL
)
SELECT table_name, column_name, missing_key, count(*) AS orphan_rows,
    coalesce(known_cause, 'unknown') AS cause
FROM (FROM pointers ANTI JOIN valid_keys USING (parent, missing_key))
LEFT JOIN causes USING (parent, missing_key)
GROUP BY ALL
