SELECT *, 'bronze.order_payments' AS _source_table FROM current_order_payments
