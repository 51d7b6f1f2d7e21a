WITH product_versions AS (
    SELECT *, lead(loaded_at) OVER (ORDER BY position) AS replaced_at
    FROM versions WHERE table_name = 'products'
),
islands AS (
    SELECT *,
        position - row_number() OVER (
            PARTITION BY product_id, product_category_name, product_name_length,
                product_description_length, product_photos_qty, product_weight_g,
                product_length_cm, product_height_cm, product_width_cm
            ORDER BY position
        ) AS island
    FROM products_by_version JOIN product_versions USING (_snapshot_id)
),
periods AS (
    SELECT COLUMNS('^product_'), island, min(position) AS first_position,
        min(loaded_at) AS valid_from, last(replaced_at ORDER BY position) AS valid_to
    FROM islands GROUP BY ALL
)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY first_position))::INT AS period,
    valid_from, valid_to, product_category_name, product_photos_qty, product_weight_g
FROM periods
