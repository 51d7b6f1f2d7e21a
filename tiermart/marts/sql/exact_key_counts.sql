SELECT _snapshot_id, name, value, count(*) AS held, row_count
FROM (UNPIVOT raw_order_items ON order_id, product_id, seller_id)
JOIN versions USING (_snapshot_id)
WHERE table_name = 'order_items' GROUP BY ALL
