SELECT grouping(product_category_name_en, customer_state, year_month)::INT AS rolled_up,
    product_category_name_en AS category_en, customer_state, year_month,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS buyer_count, sum(amount)::DECIMAL(22, 2) AS revenue
FROM sold LEFT JOIN valid_products USING (product_id)
GROUP BY CUBE (product_category_name_en, customer_state, year_month)
HAVING count(*) > 0
