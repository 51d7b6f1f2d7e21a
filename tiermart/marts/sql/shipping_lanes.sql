SELECT seller_state, customer_state, count(*) AS item_count, avg(freight_value) AS avg_freight,
    count(days_to_deliver) AS delivered_items,
    list(days_to_deliver ORDER BY days_to_deliver)[(delivered_items + 1) // 2] AS median_days,
    list(days_to_deliver ORDER BY days_to_deliver)[(delivered_items * 9 + 9) // 10] AS p90_days,
    avg(delivered_on_time::INT) AS on_time_share
FROM sold JOIN valid_sellers USING (seller_id)
GROUP BY seller_state, customer_state
