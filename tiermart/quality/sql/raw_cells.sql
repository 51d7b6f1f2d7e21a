-- Every source value of every raw table, nulls included.
SELECT table_name, _snapshot_id, column_name, raw_value FROM (
    SELECT 'orders' AS table_name, * FROM raw_orders
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'order_items', * FROM raw_order_items
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'customers', * FROM raw_customers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'sellers', * FROM raw_sellers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'order_reviews', * FROM raw_order_reviews
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'order_payments', * FROM raw_order_payments
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'geolocation', * FROM raw_geolocation
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'category_translation', * FROM raw_category_translation
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[^_]')))
)
