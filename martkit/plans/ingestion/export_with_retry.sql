SELECT customer_id,
       count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend,
       max(order_ts) AS last_order_ts
FROM shop_orders
WHERE status = 'closed' AND customer_id IS NOT NULL
GROUP BY customer_id
