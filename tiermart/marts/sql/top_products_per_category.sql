SELECT category, year_month,
    (row_number() OVER (PARTITION BY category, year_month ORDER BY revenue DESC, product_id))::INT
        AS place,
    product_id, item_count, revenue
FROM (
    SELECT product_category_name AS category, year_month, product_id,
        count(*) AS item_count, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM sold LEFT JOIN valid_products USING (product_id) GROUP BY ALL
)
QUALIFY place <= 5
