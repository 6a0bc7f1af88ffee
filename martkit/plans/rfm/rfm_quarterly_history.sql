WITH quarters(as_of) AS (
    VALUES (DATE '2024-03-31'), (DATE '2024-06-30'), (DATE '2024-09-30'), (DATE '2024-12-31')
), metrics AS (
    SELECT as_of, s.customer_id,
           max(o.order_ts)::DATE AS last_date,
           count(o.order_id) AS orders,
           coalesce(sum(o.amount), 0) AS spend
    FROM shoppers s
    JOIN quarters ON s.registered_at IS NULL OR s.registered_at::DATE <= as_of
    LEFT JOIN (SELECT * FROM shop_orders WHERE status = 'closed' AND amount >= 0) o
           ON o.customer_id = s.customer_id AND o.order_ts::DATE <= as_of
    GROUP BY as_of, s.customer_id
), coded AS (
    SELECT as_of, customer_id,
           concat_ws('-',
               ntile(5) OVER (PARTITION BY as_of ORDER BY last_date NULLS FIRST, customer_id),
               ntile(5) OVER (PARTITION BY as_of ORDER BY orders, customer_id),
               ntile(5) OVER (PARTITION BY as_of ORDER BY spend, customer_id)) AS rfm_code
    FROM metrics
)
SELECT *, lag(rfm_code) OVER (PARTITION BY customer_id ORDER BY as_of) AS previous_code FROM coded
