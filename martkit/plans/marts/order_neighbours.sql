SELECT order_id, customer_id,
       lag(order_id) OVER in_time AS previous_order_id,
       lead(order_id) OVER in_time AS next_order_id,
       (order_ts::DATE - lag(order_ts::DATE) OVER in_time)::INT AS days_since_previous,
       first_value(amount) OVER in_time AS first_amount,
       nth_value(amount, 2) OVER in_time AS second_amount,
       last_value(amount) OVER in_time AS last_amount
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_ts, order_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
