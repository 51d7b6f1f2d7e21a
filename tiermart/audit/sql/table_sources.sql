-- The silver and gold tables, and what each is built from.
SELECT 'silver' AS layer, table_name,
    if(table_name = 'products', ['products', 'category_translation'], [table_name]) AS sources
FROM unnest([
    'orders', 'order_items', 'customers', 'products',
    'sellers', 'order_reviews', 'order_payments', 'geolocation'
]) AS silver(table_name)
UNION ALL FROM (VALUES
    ('gold', 'dim_dates', ['orders']),
    ('gold', 'dim_customers', ['customers', 'orders']),
    ('gold', 'dim_products', ['products']),
    ('gold', 'dim_sellers', ['sellers']),
    ('gold', 'fact_order_items',
        ['orders', 'order_items', 'customers', 'order_reviews', 'order_payments'])
)
