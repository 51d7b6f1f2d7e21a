FROM raw_order_items WHERE ('order_items', _snapshot_id) IN (FROM current_ids)
