-- The published silver items of each snapshot, and which of their parents are published too.
-- Builds on: silver_loads
WITH loaded AS (
    SELECT snapshot_id, table_name, _snapshot_id FROM silver_loads WHERE status = 'loaded'
)
SELECT snapshot_id, order_id, price, freight_value,
    o.order_id IS NOT NULL AS has_order, c.customer_id IS NOT NULL AS is_sold,
    p.product_id IS NOT NULL AND s.seller_id IS NOT NULL AS is_catalogued
FROM (FROM items_by_version NATURAL JOIN loaded WHERE table_name = 'order_items')
LEFT JOIN (FROM orders_by_version NATURAL JOIN loaded WHERE table_name = 'orders') o
    USING (snapshot_id, order_id)
LEFT JOIN (FROM customers_by_version NATURAL JOIN loaded WHERE table_name = 'customers') c
    USING (snapshot_id, customer_id)
LEFT JOIN (FROM products_by_version NATURAL JOIN loaded WHERE table_name = 'products') p
    USING (snapshot_id, product_id)
LEFT JOIN (FROM typed_sellers NATURAL JOIN loaded WHERE table_name = 'sellers') s
    USING (snapshot_id, seller_id)
