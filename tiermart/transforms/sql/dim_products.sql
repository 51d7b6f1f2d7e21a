SELECT product_id, product_category_name, product_category_name_en,
    * EXCLUDE (product_id, product_category_name, product_category_name_en),
    try_cast(product_length_cm::HUGEINT * product_height_cm * product_width_cm AS INT)
        AS product_volume_cm3
FROM valid_products
