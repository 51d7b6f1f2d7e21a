WITH judged(table_name, key, required, state, fields) AS (
    SELECT 'orders', [order_id], customer_id || order_status || order_purchase_ts, '', to_json(t)
    FROM current_orders t
    UNION ALL
    SELECT 'order_items', [order_id, order_item_id::VARCHAR],
        product_id || seller_id || price || freight_value, '', to_json(t)
    FROM current_order_items t
    UNION ALL
    SELECT 'customers', [customer_id],
        customer_unique_id || customer_zip_code_prefix || customer_city, customer_state, to_json(t)
    FROM current_customers t
    UNION ALL SELECT 'products', [product_id], '', '', to_json(t) FROM current_products t
    UNION ALL
    SELECT 'sellers', [seller_id], seller_zip_code_prefix || seller_city, seller_state, to_json(t)
    FROM current_sellers t
    UNION ALL
    SELECT 'order_reviews', [review_id, order_id],
        review_score::VARCHAR || review_creation_date || review_answer_ts, '', to_json(t)
    FROM current_order_reviews t
    UNION ALL
    SELECT 'order_payments', [order_id, payment_sequential::VARCHAR],
        payment_type || payment_installments || payment_value, '', to_json(t)
    FROM current_order_payments t
),
faults AS (
    SELECT *,
        CASE
            WHEN list_count(key) < len(key) THEN 'null_key'
            WHEN required || state IS NULL THEN 'null_required'
            WHEN length(state) > 2 THEN 'long_state'
        END AS fault
    FROM judged
)
SELECT table_name, disposition, count(*) AS row_count FROM (
    SELECT table_name,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY table_name, fields) > 1 THEN 'repeat'
            WHEN count(DISTINCT fields) OVER (PARTITION BY table_name, key, fault) > 1
                THEN 'key_conflict'
            ELSE 'published'
        END AS disposition
    FROM faults
)
GROUP BY ALL
