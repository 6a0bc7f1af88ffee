SELECT channel, DATE '2024-11-29' AS load_date,
       count(*) FILTER (order_ts >= '2024-11-29') AS day_orders,
       coalesce(sum(amount) FILTER (order_ts >= '2024-11-29'), 0)::DECIMAL(28, 2) AS day_revenue,
       count(*) AS month_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS month_revenue
FROM shop_orders
WHERE status = 'closed' AND order_ts >= '2024-11-01' AND order_ts < '2024-11-30'
GROUP BY channel
