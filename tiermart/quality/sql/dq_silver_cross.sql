SELECT *, observed = 0 AS passed FROM (VALUES
    ('order_items', 'ref_integrity_order_items_order_id_to_orders', 'error',
        (SELECT count(*) FROM valid_items ANTI JOIN valid_orders USING (order_id))),
    ('order_items', 'ref_integrity_order_items_product_id_to_products', 'error',
        (SELECT count(*) FROM valid_items ANTI JOIN valid_products USING (product_id))),
    ('order_items', 'ref_integrity_order_items_seller_id_to_sellers', 'error',
        (SELECT count(*) FROM valid_items ANTI JOIN valid_sellers USING (seller_id))),
    ('order_reviews', 'ref_integrity_order_reviews_order_id_to_orders', 'warning',
        (SELECT count(*) FROM valid_reviews ANTI JOIN valid_orders USING (order_id))),
    ('order_payments', 'ref_integrity_order_payments_order_id_to_orders', 'warning',
        (SELECT count(*) FROM valid_payments ANTI JOIN valid_orders USING (order_id))),
    ('orders', 'ref_integrity_orders_customer_id_to_customers', 'warning',
        (SELECT count(*) FROM valid_orders ANTI JOIN valid_customers USING (customer_id))),
    ('order_items', 'range_price', 'error', (SELECT count(*) FROM valid_items WHERE price < 0)),
    ('order_items', 'range_freight_value', 'error',
        (SELECT count(*) FROM valid_items WHERE freight_value < 0)),
    ('order_payments', 'range_payment_value', 'error',
        (SELECT count(*) FROM valid_payments WHERE payment_value < 0)),
    ('order_payments', 'range_payment_installments', 'warning',
        (SELECT count(*) FROM valid_payments WHERE payment_installments < 0)),
    ('order_reviews', 'range_review_score', 'error',
        (SELECT count(*) FROM valid_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5))),
    ('orders', 'timestamp_order', 'warning', (
        SELECT count(*) FROM valid_orders
        WHERE order_approved_at < order_purchase_ts
            OR delivered_carrier_at < order_approved_at
            OR delivered_customer_at < delivered_carrier_at
    ))
) AS results(table_name, check_name, severity, observed)
