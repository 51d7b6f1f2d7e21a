SELECT product_id,
    if(trim(product_category_name, ' ') <> '', product_category_name, NULL) AS true_category
FROM valid_products WHERE regexp_matches(product_id, '[012]$') OR true_category IS NULL
