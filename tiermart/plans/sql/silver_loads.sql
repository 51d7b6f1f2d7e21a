-- A table passes its constraints exactly if all its raw rows are valid.
-- Builds on: tables_as_of
WITH accepted AS (FROM tables_as_of QUALIFY count(*) OVER (PARTITION BY snapshot_id) = 9),
points AS (
    SELECT _snapshot_id, geolocation_zip_code_prefix AS prefix,
        as_double(geolocation_lat) AS lat, as_double(geolocation_lng) AS lng,
        geolocation_city AS city, as_state(geolocation_state) AS state
    FROM raw_geolocation
    QUALIFY row_number() OVER (
        PARTITION BY _snapshot_id, prefix ORDER BY _inserted_at DESC, lat, lng, city, state
    ) = 1
),
sound(table_name, _snapshot_id, sound_rows, candidates) AS (
    SELECT 'orders', _snapshot_id, count(*), NULL::BIGINT FROM orders_by_version GROUP BY ALL
    UNION ALL SELECT 'order_items', _snapshot_id, count(*), NULL FROM items_by_version GROUP BY ALL
    UNION ALL
    SELECT 'customers', _snapshot_id, count(*), NULL FROM customers_by_version GROUP BY ALL
    UNION ALL SELECT 'products', _snapshot_id, count(*), NULL FROM products_by_version GROUP BY ALL
    UNION ALL
    SELECT 'order_reviews', _snapshot_id, count(*), NULL FROM reviews_by_version GROUP BY ALL
    UNION ALL
    SELECT 'order_payments', _snapshot_id, count(*), NULL FROM payments_by_version GROUP BY ALL
    UNION ALL
    SELECT 'sellers', _snapshot_id, count(DISTINCT seller_id), NULL FROM typed_sellers
    WHERE COLUMNS(*) IS NOT NULL AND length(seller_state) <= 2 GROUP BY ALL
    UNION ALL
    SELECT 'geolocation', _snapshot_id,
        count(prefix || lat || lng || city) FILTER (length(state) <= 2), count(*)
    FROM points GROUP BY ALL
),
doubled AS (
    SELECT snapshot_id, 'products'
    FROM (FROM raw_products NATURAL JOIN accepted WHERE table_name = 'products')
    JOIN (
        SELECT snapshot_id, product_category_name
        FROM raw_category_translation NATURAL JOIN accepted
        WHERE table_name = 'category_translation' GROUP BY ALL HAVING count(*) > 1
    ) USING (snapshot_id, product_category_name)
)
SELECT snapshot_id, step, table_name, _snapshot_id,
    CASE
        WHEN sound_rows IS DISTINCT FROM coalesce(candidates, row_count) THEN 'failed'
        WHEN (snapshot_id, table_name) IN (FROM doubled) THEN 'failed'
        WHEN 2 * sound_rows < row_count THEN 'dq_rejected'
        ELSE 'loaded'
    END AS status,
    sound_rows
FROM accepted LEFT JOIN sound USING (table_name, _snapshot_id)
WHERE table_name <> 'category_translation'
