SELECT order_id, customer_id, amount,
       row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, order_id) AS row_no,
       rank() OVER by_amount AS amount_rank,
       dense_rank() OVER by_amount AS amount_dense_rank,
       percent_rank() OVER by_amount AS relative_rank,
       cume_dist() OVER by_amount AS cumulative_share
FROM shop_orders
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
WINDOW by_amount AS (PARTITION BY customer_id ORDER BY amount DESC)
