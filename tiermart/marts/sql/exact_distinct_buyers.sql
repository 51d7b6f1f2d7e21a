SELECT product_category_name AS category, coalesce(year_month, 'all') AS period,
    count(*) AS items, count(DISTINCT customer_unique_id) AS buyers
FROM sold LEFT JOIN valid_products USING (product_id)
GROUP BY product_category_name, ROLLUP (year_month)
