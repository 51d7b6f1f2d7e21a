-- Builds on: basket_pairs
WITH RECURSIVE
holders AS (SELECT product_id, list(order_id) AS orders FROM basket_contents GROUP BY ALL),
bundles(products, orders) AS (
    SELECT [product_id], orders FROM holders
    UNION ALL
    SELECT list_append(products, product_b), list_intersect(b.orders, h.orders) AS shared
    FROM bundles b
    JOIN basket_pairs ON product_a = products[-1] AND together >= 5
    JOIN holders h ON h.product_id = product_b
    WHERE len(products) < 4 AND len(shared) >= 5
)
SELECT array_to_string(products, ',') AS bundle, len(products)::INT AS bundle_size,
    len(orders) AS baskets,
    baskets / (SELECT count(DISTINCT order_id) FROM basket_contents) AS support
FROM bundles WHERE len(products) >= 3
