WITH order_versions AS (FROM versions WHERE table_name = 'orders'),
numbered AS (FROM orders_by_version JOIN order_versions USING (_snapshot_id)),
compared AS (
    SELECT coalesce(n.position, o.position + 1) AS position,
        coalesce(n.order_id, o.order_id) AS order_id,
        if(o.order_id IS NULL, 'added', if(n.order_id IS NULL, 'removed', 'changed'))
            AS change_type,
        concat_ws(',',
            if(o.customer_id <> n.customer_id, 'customer_id', NULL),
            if(o.delivered_carrier_at IS DISTINCT FROM n.delivered_carrier_at,
                'delivered_carrier_at', NULL),
            if(o.delivered_customer_at IS DISTINCT FROM n.delivered_customer_at,
                'delivered_customer_at', NULL),
            if(o.estimated_delivery_at IS DISTINCT FROM n.estimated_delivery_at,
                'estimated_delivery_at', NULL),
            if(o.order_approved_at IS DISTINCT FROM n.order_approved_at, 'order_approved_at', NULL),
            if(o.order_purchase_ts <> n.order_purchase_ts, 'order_purchase_ts', NULL),
            if(o.order_status <> n.order_status, 'order_status', NULL)
        ) AS differing,
        o.order_status AS old_status, n.order_status AS new_status
    FROM numbered o FULL JOIN numbered n ON n.position = o.position + 1 AND n.order_id = o.order_id
)
SELECT _snapshot_id AS snapshot_id, order_id, change_type,
    if(change_type = 'changed', differing, NULL) AS changed_columns, old_status, new_status
FROM compared JOIN order_versions USING (position)
WHERE position > 1 AND (change_type <> 'changed' OR differing <> '')
