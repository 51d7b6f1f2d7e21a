SELECT product_id, product_category_name, product_category_name_en,
    p.* EXCLUDE (product_id, product_category_name, _snapshot_id),
    (
        SELECT _snapshot_id FROM versions WHERE table_name IN ('products', 'category_translation')
        ORDER BY loaded_at DESC, _snapshot_id DESC LIMIT 1
    ) AS _snapshot_id,
    'bronze.products' AS _source_table
FROM current_products p LEFT JOIN current_translations USING (product_category_name)
