SELECT order_id, customer_id,
       (sum(amount) OVER (own ORDER BY order_ts, order_id))::DECIMAL(28, 2) AS running_spend,
       (avg(amount) OVER (own ORDER BY order_ts, order_id ROWS 2 PRECEDING))::DOUBLE
           AS moving_average,
       (sum(amount) OVER (own ORDER BY order_ts::DATE RANGE INTERVAL 29 DAY PRECEDING))
           ::DECIMAL(28, 2) AS spend_30_days,
       (sum(amount) OVER own)::DECIMAL(28, 2) AS lifetime_spend
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
