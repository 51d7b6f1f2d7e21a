SELECT *, 'bronze.orders' AS _source_table FROM current_orders
