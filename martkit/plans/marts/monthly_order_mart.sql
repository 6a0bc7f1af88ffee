SELECT date_trunc('month', order_ts)::DATE AS order_month, channel, segment,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       avg(amount)::DOUBLE AS avg_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount
FROM shop_orders LEFT JOIN shoppers USING (customer_id)
WHERE status = 'closed' AND order_ts IS NOT NULL
GROUP BY ALL
