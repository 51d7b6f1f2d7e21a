SELECT *, 'bronze.order_items' AS _source_table FROM current_order_items
