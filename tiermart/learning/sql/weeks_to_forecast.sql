SELECT product_category_name AS category, week_start,
    count(*) FILTER (order_purchase_date - week_start BETWEEN 0 AND 6) AS actual_units
FROM (
    SELECT *, DATE '2024-04-01' + 7 * unnest(range(8))::INT AS week_start
    FROM sold JOIN valid_products USING (product_id)
)
WHERE category IS NOT NULL
GROUP BY ALL HAVING min(order_purchase_date) < '2024-04-01'
