SELECT *, 'bronze.sellers' AS _source_table FROM current_sellers
