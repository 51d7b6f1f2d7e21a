-- The distance from every located seller prefix to every located buyer prefix, by brute force.
SELECT seller_zip_code_prefix, customer_zip_code_prefix,
    2 * 6371 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, 0))) AS distance_km
FROM (
    SELECT s.prefix AS seller_zip_code_prefix, c.prefix AS customer_zip_code_prefix,
        sin(radians(s.lat - c.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(s.lng - c.lng) / 2) ** 2
            AS haversine
    FROM locations s, locations c
    WHERE s.prefix IN (SELECT seller_zip_code_prefix FROM valid_sellers)
        AND c.prefix IN (SELECT customer_zip_code_prefix FROM valid_customers)
)
