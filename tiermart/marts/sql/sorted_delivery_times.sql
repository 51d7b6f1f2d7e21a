SELECT customer_state, year_month,
    list_sort(list(
        floor((epoch_us(delivered_customer_at) - epoch_us(order_purchase_ts)) / 1e6)::BIGINT
    )) AS durations
FROM buyer_orders WHERE delivered_customer_at IS NOT NULL GROUP BY ALL
