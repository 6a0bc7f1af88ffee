SELECT order_id, date_trunc('month', order_ts)::DATE AS order_month, customer_id, order_ts, status,
       amount, note
FROM shop_orders
