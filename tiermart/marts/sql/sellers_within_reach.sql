-- Builds on: prefix_distances
SELECT customer_zip_code_prefix AS zip_code_prefix, buyer_count,
    count(seller_id) AS seller_count, min(distance_km) AS nearest_km
FROM (
    SELECT customer_zip_code_prefix, count(DISTINCT customer_unique_id) AS buyer_count
    FROM valid_customers JOIN locations ON prefix = customer_zip_code_prefix GROUP BY ALL
)
LEFT JOIN (
    FROM valid_sellers JOIN prefix_distances USING (seller_zip_code_prefix) WHERE distance_km <= 50
) USING (customer_zip_code_prefix)
GROUP BY ALL
