-- Builds on: column_profile
SELECT _snapshot_id AS snapshot_id, table_name, 'not_empty' AS check_name, 'error' AS severity,
    row_count AS observed, row_count > 0 AS passed, NULL::DOUBLE AS null_rate
FROM versions
UNION ALL SELECT _snapshot_id, table_name, 'schema', 'error', 0, true, NULL FROM versions
UNION ALL
SELECT snapshot_id, table_name, 'pk_null_' || column_name, 'error',
    null_count, null_count = 0, null_count / row_count
FROM column_profile
WHERE table_name || '.' || column_name IN (
    'orders.order_id', 'order_items.order_id', 'order_items.order_item_id', 'customers.customer_id',
    'products.product_id', 'sellers.seller_id',
    'order_reviews.review_id', 'order_payments.order_id',
    'geolocation.geolocation_zip_code_prefix', 'category_translation.product_category_name'
)
