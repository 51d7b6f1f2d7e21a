SELECT product_id,
    last(product_category_name ORDER BY position) AS product_category_name,
    last(product_weight_g ORDER BY position) AS product_weight_g,
    first(product_photos_qty ORDER BY position) AS product_photos_qty,
    first(_snapshot_id ORDER BY position) AS first_snapshot_id,
    last(_snapshot_id ORDER BY position) AS last_snapshot_id
FROM products_by_version JOIN versions USING (_snapshot_id)
WHERE table_name = 'products'
GROUP BY ALL
