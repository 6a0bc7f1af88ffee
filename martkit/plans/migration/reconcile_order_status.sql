WITH logged AS (
    SELECT order_id,
           last(status ORDER BY changed_at, log_id) AS status,
           min(changed_at)::DATE AS order_date
    FROM order_status_log
    GROUP BY order_id
)
SELECT coalesce(o.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN 'missing'
            WHEN o.order_id IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
       o.status AS old_status, o.order_ts::DATE AS old_date,
       l.status AS new_status, l.order_date AS new_date
FROM shop_orders o FULL JOIN logged l ON l.order_id = o.order_id
WHERE (old_status = new_status AND old_date = new_date) IS NOT TRUE
