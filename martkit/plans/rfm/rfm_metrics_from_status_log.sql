WITH statuses AS (
    SELECT order_id, status
    FROM order_status_log
    WHERE changed_at < '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, log_id DESC) = 1
), closed AS (
    SELECT o.*
    FROM shop_orders o JOIN statuses USING (order_id)
    WHERE statuses.status = 'closed' AND year(order_ts) = 2024 AND amount >= 0
)
SELECT customer_id,
       max(order_ts)::DATE AS last_order_date,
       (DATE '2024-12-31' - max(order_ts)::DATE)::INT AS recency_days,
       count(order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend
FROM shoppers LEFT JOIN closed USING (customer_id)
GROUP BY customer_id
