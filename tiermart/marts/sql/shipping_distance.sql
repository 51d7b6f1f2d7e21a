-- Builds on: prefix_distances
SELECT order_id, order_item_id, distance_km,
    freight_value::DOUBLE / nullif(distance_km, 0) AS freight_per_km
FROM sold
LEFT JOIN valid_sellers USING (seller_id)
LEFT JOIN prefix_distances USING (seller_zip_code_prefix, customer_zip_code_prefix)
