WITH orders_by_month AS (
    SELECT *, date_trunc('month', order_ts)::DATE AS order_month,
           if(order_ts >= '2024-11-01' AND status = 'closed', 2, 1) AS load_no
    FROM shop_orders
)
SELECT order_id, order_month, status, amount, load_no
FROM orders_by_month
QUALIFY load_no = max(load_no) OVER (PARTITION BY order_month)
