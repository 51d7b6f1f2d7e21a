SELECT product_category_name AS category,
    count(*) / ceil((DATE '2024-04-01' - min(min(order_purchase_date)) OVER ()) / 7) AS units
FROM sold JOIN valid_products USING (product_id)
WHERE order_purchase_date < '2024-04-01' AND category IS NOT NULL
GROUP BY category
