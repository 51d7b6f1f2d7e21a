-- The source columns that stand for something other than text.
SELECT table_name, column_name, target_type, coalesce(renamed, column_name) AS typed_name
FROM (VALUES
    ('orders', 'order_purchase_timestamp', 'time', 'order_purchase_ts'),
    ('orders', 'order_approved_at', 'time', NULL),
    ('orders', 'order_delivered_carrier_date', 'time', 'delivered_carrier_at'),
    ('orders', 'order_delivered_customer_date', 'time', 'delivered_customer_at'),
    ('orders', 'order_estimated_delivery_date', 'time', 'estimated_delivery_at'),
    ('order_items', 'order_item_id', 'int', NULL),
    ('order_items', 'shipping_limit_date', 'time', NULL),
    ('order_items', 'price', 'money', NULL),
    ('order_items', 'freight_value', 'money', NULL),
    ('products', 'product_name_lenght', 'int', 'product_name_length'),
    ('products', 'product_description_lenght', 'int', 'product_description_length'),
    ('products', 'product_photos_qty', 'int', NULL),
    ('products', 'product_weight_g', 'int', NULL),
    ('products', 'product_length_cm', 'int', NULL),
    ('products', 'product_height_cm', 'int', NULL),
    ('products', 'product_width_cm', 'int', NULL),
    ('order_reviews', 'review_score', 'smallint', NULL),
    ('order_reviews', 'review_creation_date', 'time', NULL),
    ('order_reviews', 'review_answer_timestamp', 'time', 'review_answer_ts'),
    ('order_payments', 'payment_sequential', 'int', NULL),
    ('order_payments', 'payment_installments', 'int', NULL),
    ('order_payments', 'payment_value', 'money', NULL),
    ('geolocation', 'geolocation_lat', 'double', NULL),
    ('geolocation', 'geolocation_lng', 'double', NULL)
) AS listed(table_name, column_name, target_type, renamed)
