WITH lines AS (
    SELECT order_id,
           count(*) AS positions,
           sum((price::DECIMAL(24, 2) - coalesce(discount, 0)) * quantity) AS total,
           bool_or(price IS NULL OR quantity IS NULL) AS incomplete
    FROM order_positions
    GROUP BY order_id
)
SELECT coalesce(o.order_id, lines.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN lines.order_id IS NULL THEN 'no_positions'
            WHEN amount IS NULL OR incomplete THEN 'incomplete'
            WHEN amount <> total THEN 'mismatch' END AS problem,
       coalesce(positions, 0) AS position_count,
       amount,
       total AS positions_total,
       amount - total AS gap
FROM shop_orders o FULL JOIN lines ON lines.order_id = o.order_id
WHERE problem IS NOT NULL
