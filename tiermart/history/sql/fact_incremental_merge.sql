-- Builds on: fact_order_items
WITH used AS (
    FROM versions
    WHERE table_name IN ('order_items', 'orders', 'customers', 'order_payments', 'order_reviews')
),
earlier AS (
    SELECT table_name, last(_snapshot_id ORDER BY position) FROM used
    WHERE loaded_at <= (
        SELECT max(loaded_at) FROM used GROUP BY _snapshot_id ORDER BY 1 DESC LIMIT 1 OFFSET 1
    )
    GROUP BY ALL
),
old_fact AS (
    SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id,
        order_purchase_ts::DATE AS order_purchase_date, order_status, price, freight_value,
        try_cast(price + freight_value AS DECIMAL(12, 2)) AS total_value,
        payment_type, payment_installments, review_score,
        order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at,
        delivered_customer_at::DATE - order_purchase_ts::DATE AS days_to_deliver,
        delivered_customer_at::DATE - estimated_delivery_at::DATE AS days_delivery_vs_estimate,
        delivered_customer_at <= estimated_delivery_at AS delivered_on_time
    FROM (FROM items_by_version WHERE ('order_items', _snapshot_id) IN (FROM earlier))
    JOIN (FROM orders_by_version WHERE ('orders', _snapshot_id) IN (FROM earlier)) USING (order_id)
    JOIN (FROM customers_by_version WHERE ('customers', _snapshot_id) IN (FROM earlier))
        USING (customer_id)
    LEFT JOIN (
        SELECT order_id, max(payment_installments) AS payment_installments,
            first(payment_type ORDER BY payment_value DESC, payment_sequential) AS payment_type
        FROM payments_by_version WHERE ('order_payments', _snapshot_id) IN (FROM earlier)
        GROUP BY ALL
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id,
            first(review_score ORDER BY review_answer_ts DESC, review_id) AS review_score
        FROM reviews_by_version WHERE ('order_reviews', _snapshot_id) IN (FROM earlier)
        GROUP BY ALL
    ) USING (order_id)
),
compared AS (
    SELECT order_id, order_item_id,
        if(o.price IS NULL, 'insert', if(n.price IS NULL, 'delete', 'update')) AS action,
        to_json(o) AS old_row, to_json(n) AS new_row,
        o.total_value AS old_total_value, n.total_value AS new_total_value
    FROM old_fact o FULL JOIN fact_order_items n USING (order_id, order_item_id)
)
SELECT order_id, order_item_id, action,
    if(action = 'update', array_to_string(list_sort(list_filter(
        json_keys(new_row), lambda name: json_extract(old_row, name) <> json_extract(new_row, name)
    )), ','), NULL) AS changed_columns,
    old_total_value, new_total_value
FROM compared WHERE action <> 'update' OR old_row <> new_row
