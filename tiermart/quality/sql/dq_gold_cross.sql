-- Builds on: fact_order_items, dim_dates, dim_customers, dim_products, dim_sellers
WITH fact AS (FROM fact_order_items),
results(check_name, severity, observed) AS (VALUES
    ('ref_integrity_customer_unique_id_to_dim_customers', 'error',
        (SELECT count(*) FROM fact ANTI JOIN dim_customers USING (customer_unique_id))),
    ('ref_integrity_product_id_to_dim_products', 'error',
        (SELECT count(*) FROM fact ANTI JOIN dim_products USING (product_id))),
    ('ref_integrity_seller_id_to_dim_sellers', 'error',
        (SELECT count(*) FROM fact ANTI JOIN dim_sellers USING (seller_id))),
    ('ref_integrity_order_purchase_date_to_dim_dates', 'error',
        (SELECT count(*) FROM fact ANTI JOIN dim_dates ON order_purchase_date = date_key)),
    ('range_total_value', 'error', (SELECT count(*) FROM fact WHERE total_value < 0)),
    ('range_price', 'error', (SELECT count(*) FROM fact WHERE price < 0)),
    ('range_freight_value', 'error', (SELECT count(*) FROM fact WHERE freight_value < 0)),
    ('range_review_score', 'error',
        (SELECT count(*) FROM fact WHERE review_score NOT IN (1, 2, 3, 4, 5))),
    ('range_days_to_deliver', 'warning', (SELECT count(*) FROM fact WHERE days_to_deliver < 0)),
    ('range_payment_installments', 'warning',
        (SELECT count(*) FROM fact WHERE payment_installments < 0)),
    ('transform_null_fact_order_items_total_value', 'warning',
        (SELECT count(*) - count(total_value) FROM fact)),
    ('transform_null_fact_order_items_order_purchase_date', 'warning',
        (SELECT count(*) - count(order_purchase_date) FROM fact)),
    ('transform_null_fact_order_items_customer_unique_id', 'warning',
        (SELECT count(*) - count(customer_unique_id) FROM fact)),
    ('transform_null_dim_products_product_volume_cm3', 'warning', (
        SELECT count(*) - count(product_volume_cm3) FROM dim_products
        WHERE COLUMNS('_cm$') IS NOT NULL
    ))
)
SELECT if(check_name LIKE '%volume%', 'dim_products', 'fact_order_items') AS table_name,
    *, observed = 0 AS passed
FROM results
