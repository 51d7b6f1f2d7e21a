-- Relations that the other statements start from: typed, current, valid and sold rows.
-- The as_<kind>(column) casts are spelled out by crosscheck.py.
WITH stamps AS (
    SELECT 'orders' AS table_name, _snapshot_id, _inserted_at FROM raw_orders
    UNION ALL SELECT 'order_items', _snapshot_id, _inserted_at FROM raw_order_items
    UNION ALL SELECT 'customers', _snapshot_id, _inserted_at FROM raw_customers
    UNION ALL SELECT 'products', _snapshot_id, _inserted_at FROM raw_products
    UNION ALL SELECT 'sellers', _snapshot_id, _inserted_at FROM raw_sellers
    UNION ALL SELECT 'order_reviews', _snapshot_id, _inserted_at FROM raw_order_reviews
    UNION ALL SELECT 'order_payments', _snapshot_id, _inserted_at FROM raw_order_payments
    UNION ALL SELECT 'geolocation', _snapshot_id, _inserted_at FROM raw_geolocation
    UNION ALL
    SELECT 'category_translation', _snapshot_id, _inserted_at FROM raw_category_translation
),
versions AS (
    SELECT *,
        row_number() OVER in_order AS position,
        lead(_snapshot_id) OVER in_order IS NULL AS is_current
    FROM (
        SELECT table_name, _snapshot_id, count(*) AS row_count,
            make_timestamp(epoch_us(max(_inserted_at))) AS loaded_at
        FROM stamps GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY table_name ORDER BY loaded_at, _snapshot_id)
),
current_ids AS (SELECT table_name, _snapshot_id FROM versions WHERE is_current),

typed_orders AS (
    SELECT order_id, customer_id, order_status,
        as_time(order_purchase_timestamp) AS order_purchase_ts,
        as_time(order_approved_at) AS order_approved_at,
        as_time(order_delivered_carrier_date) AS delivered_carrier_at,
        as_time(order_delivered_customer_date) AS delivered_customer_at,
        as_time(order_estimated_delivery_date) AS estimated_delivery_at,
        _snapshot_id, _inserted_at
    FROM raw_orders
),
typed_order_items AS (
    SELECT order_id, as_int(order_item_id) AS order_item_id, product_id, seller_id,
        as_time(shipping_limit_date) AS shipping_limit_date,
        as_money(price) AS price, as_money(freight_value) AS freight_value,
        _snapshot_id, _inserted_at
    FROM raw_order_items
),
typed_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
        as_state(customer_state) AS customer_state, _snapshot_id, _inserted_at
    FROM raw_customers
),
typed_products AS (
    SELECT product_id, product_category_name,
        as_int(product_name_lenght) AS product_name_length,
        as_int(product_description_lenght) AS product_description_length,
        as_int(product_photos_qty) AS product_photos_qty,
        as_int(product_weight_g) AS product_weight_g,
        as_int(product_length_cm) AS product_length_cm,
        as_int(product_height_cm) AS product_height_cm,
        as_int(product_width_cm) AS product_width_cm,
        _snapshot_id, _inserted_at
    FROM raw_products
),
typed_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city,
        as_state(seller_state) AS seller_state, _snapshot_id, _inserted_at
    FROM raw_sellers
),
typed_order_reviews AS (
    SELECT review_id, order_id, try_cast(as_int(review_score) AS SMALLINT) AS review_score,
        review_comment_title, review_comment_message,
        as_time(review_creation_date) AS review_creation_date,
        as_time(review_answer_timestamp) AS review_answer_ts,
        _snapshot_id, _inserted_at
    FROM raw_order_reviews
),
typed_order_payments AS (
    SELECT order_id, as_int(payment_sequential) AS payment_sequential, payment_type,
        as_int(payment_installments) AS payment_installments,
        as_money(payment_value) AS payment_value, _snapshot_id, _inserted_at
    FROM raw_order_payments
),

current_orders AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_orders
    WHERE ('orders', _snapshot_id) IN (FROM current_ids)
),
current_order_items AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_order_items
    WHERE ('order_items', _snapshot_id) IN (FROM current_ids)
),
current_customers AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_customers
    WHERE ('customers', _snapshot_id) IN (FROM current_ids)
),
current_products AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_products
    WHERE ('products', _snapshot_id) IN (FROM current_ids)
),
current_sellers AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_sellers
    WHERE ('sellers', _snapshot_id) IN (FROM current_ids)
),
current_order_reviews AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_order_reviews
    WHERE ('order_reviews', _snapshot_id) IN (FROM current_ids)
),
current_order_payments AS (
    SELECT * EXCLUDE (_inserted_at) FROM typed_order_payments
    WHERE ('order_payments', _snapshot_id) IN (FROM current_ids)
),
current_translations AS (
    SELECT product_category_name, product_category_name_english AS product_category_name_en
    FROM raw_category_translation
    WHERE ('category_translation', _snapshot_id) IN (FROM current_ids)
),
kept_points AS (
    SELECT geolocation_zip_code_prefix AS prefix,
        as_double(geolocation_lat) AS lat, as_double(geolocation_lng) AS lng,
        geolocation_city AS city, as_state(geolocation_state) AS state, _snapshot_id,
        lat IS NULL AND coalesce(trim(geolocation_lat, ' ') <> '', false) AS lost_lat,
        lng IS NULL AND coalesce(trim(geolocation_lng, ' ') <> '', false) AS lost_lng
    FROM raw_geolocation
    WHERE ('geolocation', _snapshot_id) IN (FROM current_ids)
    QUALIFY row_number() OVER (
        PARTITION BY prefix
        ORDER BY _inserted_at DESC, lat, lng, city, state, lost_lat OR lost_lng, lost_lng
    ) = 1
),
locations AS (SELECT prefix, lat, lng FROM kept_points WHERE abs(lat) <= 90 AND abs(lng) <= 180),

orders_by_version AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_orders
        WHERE COLUMNS(['order_id', 'customer_id', 'order_status', 'order_purchase_ts']) IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, order_id) = 1
),
items_by_version AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_order_items
        WHERE COLUMNS(* EXCLUDE (shipping_limit_date)) IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, order_id, order_item_id) = 1
),
customers_by_version AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_customers
        WHERE COLUMNS(*) IS NOT NULL AND length(customer_state) <= 2
    )
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, customer_id) = 1
),
products_by_version AS (
    FROM (SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_products WHERE product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, product_id) = 1
),
reviews_by_version AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_order_reviews
        WHERE COLUMNS(* EXCLUDE (review_comment_title, review_comment_message)) IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, review_id, order_id) = 1
),
payments_by_version AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_inserted_at) FROM typed_order_payments
        WHERE COLUMNS(*) IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY _snapshot_id, order_id, payment_sequential) = 1
),

valid_orders AS (
    SELECT * EXCLUDE (_snapshot_id),
        order_purchase_ts::DATE AS order_purchase_date,
        strftime(order_purchase_ts, '%Y-%m') AS year_month,
        (delivered_customer_at::DATE - order_purchase_ts::DATE)::INT AS days_to_deliver,
        (delivered_customer_at::DATE - estimated_delivery_at::DATE)::INT
            AS days_delivery_vs_estimate,
        delivered_customer_at <= estimated_delivery_at AS delivered_on_time
    FROM orders_by_version WHERE ('orders', _snapshot_id) IN (FROM current_ids)
),
valid_items AS (
    SELECT * EXCLUDE (_snapshot_id) FROM items_by_version
    WHERE ('order_items', _snapshot_id) IN (FROM current_ids)
),
valid_customers AS (
    SELECT * EXCLUDE (_snapshot_id) FROM customers_by_version
    WHERE ('customers', _snapshot_id) IN (FROM current_ids)
),
valid_translations AS (
    FROM (SELECT DISTINCT * FROM current_translations WHERE product_category_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY product_category_name) = 1
),
valid_products AS (
    SELECT * EXCLUDE (_snapshot_id)
    FROM products_by_version LEFT JOIN valid_translations USING (product_category_name)
    WHERE ('products', _snapshot_id) IN (FROM current_ids)
),
valid_sellers AS (
    FROM (
        SELECT DISTINCT * EXCLUDE (_snapshot_id) FROM current_sellers
        WHERE COLUMNS(*) IS NOT NULL AND length(seller_state) <= 2
    )
    QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
),
valid_reviews AS (
    SELECT * EXCLUDE (_snapshot_id) FROM reviews_by_version
    WHERE ('order_reviews', _snapshot_id) IN (FROM current_ids)
),
valid_payments AS (
    SELECT * EXCLUDE (_snapshot_id) FROM payments_by_version
    WHERE ('order_payments', _snapshot_id) IN (FROM current_ids)
),

buyer_orders AS (FROM valid_orders JOIN valid_customers USING (customer_id)),
sold AS (
    SELECT *, price + freight_value AS amount FROM valid_items JOIN buyer_orders USING (order_id)
),
basket_contents AS (SELECT DISTINCT order_id, product_id FROM valid_items),

last_run_events AS (
    FROM load_events
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
),
last_table_events AS (
    FROM load_events WHERE table_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_name ORDER BY event_time DESC, event_id DESC
    ) = 1
),
last_results AS (
    FROM check_events
    QUALIFY row_number() OVER (
        PARTITION BY run_id, table_name, check_name ORDER BY checked_at DESC, check_id DESC
    ) = 1
)
