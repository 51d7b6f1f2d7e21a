SELECT order_id, item AS order_item_id, product_id, seller_id, deadline AS shipping_limit_date,
    cost AS price, freight AS freight_value, _snapshot_id,
    concat_ws(',',
        if(item IS NULL AND trim(order_item_id, ' ') <> '', 'order_item_id', NULL),
        if(deadline IS NULL AND trim(shipping_limit_date, ' ') <> '', 'shipping_limit_date', NULL),
        if(cost IS NULL AND trim(price, ' ') <> '', 'price', NULL),
        if(freight IS NULL AND trim(freight_value, ' ') <> '', 'freight_value', NULL)
    ) AS _unreadable
FROM (
    SELECT *, as_int(order_item_id) AS item, as_time(shipping_limit_date) AS deadline,
        as_money(price) AS cost, as_money(freight_value) AS freight
    FROM raw_order_items
)
