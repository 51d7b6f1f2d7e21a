SELECT *, 'bronze.customers' AS _source_table FROM current_customers
