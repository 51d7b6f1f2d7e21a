-- Per silver table, counts of its candidates' keys, null required values and overlong states.
-- Builds on: silver_products, silver_geolocation
WITH declared(table_name, key, required, state) AS (VALUES
    ('orders', ['order_id'], ['customer_id', 'order_status', 'order_purchase_ts'], NULL),
    ('order_items', ['order_id', 'order_item_id'],
        ['product_id', 'seller_id', 'price', 'freight_value'], NULL),
    ('customers', ['customer_id'],
        ['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'],
        'customer_state'),
    ('products', ['product_id'], [], NULL),
    ('sellers', ['seller_id'],
        ['seller_zip_code_prefix', 'seller_city', 'seller_state'], 'seller_state'),
    ('order_reviews', ['review_id', 'order_id'],
        ['review_score', 'review_creation_date', 'review_answer_ts'], NULL),
    ('order_payments', ['order_id', 'payment_sequential'],
        ['payment_type', 'payment_installments', 'payment_value'], NULL),
    ('geolocation', ['geolocation_zip_code_prefix'],
        ['geolocation_lat', 'geolocation_lng', 'geolocation_city', 'geolocation_state'],
        'geolocation_state')
),
candidates(table_name, fields) AS (
    SELECT 'orders', to_json(t) FROM current_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM current_order_items t
    UNION ALL SELECT 'customers', to_json(t) FROM current_customers t
    UNION ALL SELECT 'products', to_json(t) FROM silver_products t
    UNION ALL SELECT 'sellers', to_json(t) FROM current_sellers t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM current_order_reviews t
    UNION ALL SELECT 'order_payments', to_json(t) FROM current_order_payments t
    UNION ALL SELECT 'geolocation', to_json(t) FROM silver_geolocation t
),
keyed AS (
    SELECT *, list_transform(key, lambda name: json_extract_string(fields, name)) AS key_value,
        list_count(key_value) = len(key) AS key_is_filled
    FROM declared LEFT JOIN candidates USING (table_name)
)
SELECT table_name, key, state, column_name, count(fields) AS candidates,
    count(fields) - count(json_extract_string(fields, column_name)) AS nulls,
    count(*) FILTER (length(json_extract_string(fields, state)) > 2) AS long_states,
    count(*) FILTER (key_is_filled) AS filled_keys,
    count(DISTINCT key_value) FILTER (key_is_filled) AS distinct_filled_keys,
    count(DISTINCT key_value) FILTER (fields IS NOT NULL AND (key_is_filled OR len(key) > 1))
        AS distinct_keys
FROM (SELECT *, unnest(key || required) AS column_name FROM keyed)
GROUP BY ALL
