SELECT *, 'bronze.order_reviews' AS _source_table FROM current_order_reviews
