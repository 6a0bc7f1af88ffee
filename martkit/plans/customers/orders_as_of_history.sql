WITH changes AS (
    SELECT * FROM shopper_updates
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), in_force AS (
    SELECT o.order_id, o.customer_id, o.order_ts, u.update_id, u.op, u.segment, u.city_id
    FROM shop_orders o
    ASOF LEFT JOIN changes u ON u.customer_id = o.customer_id AND o.order_ts >= u.changed_at
)
SELECT order_id, update_id,
       CASE WHEN op = 'D' THEN 'deleted'
            WHEN op IS NOT NULL THEN 'update'
            WHEN s.customer_id IS NOT NULL AND order_ts IS NOT NULL THEN 'account'
            ELSE 'none' END AS origin,
       CASE origin WHEN 'update' THEN f.segment WHEN 'account' THEN s.segment END AS segment,
       CASE origin WHEN 'update' THEN f.city_id WHEN 'account' THEN s.city_id END AS city_id
FROM in_force f LEFT JOIN shoppers s ON s.customer_id = f.customer_id
