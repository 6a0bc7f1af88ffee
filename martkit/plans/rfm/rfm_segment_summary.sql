WITH metrics AS (
    SELECT s.customer_id,
           max(o.order_ts)::DATE AS last_order_date,
           count(o.order_id) AS orders,
           coalesce(sum(o.amount), 0) AS spend
    FROM shoppers s
    LEFT JOIN shop_orders o
           ON o.customer_id = s.customer_id
          AND o.status = 'closed' AND o.order_ts < '2025-01-01' AND o.amount >= 0
    GROUP BY s.customer_id
), scored AS (
    SELECT *,
           ntile(5) OVER (ORDER BY last_order_date NULLS FIRST, customer_id)::INT AS r_score,
           ntile(5) OVER (ORDER BY orders, customer_id)::INT AS f_score,
           ntile(5) OVER (ORDER BY spend, customer_id)::INT AS m_score
    FROM metrics
)
SELECT r_score, f_score, m_score,
       count(*) AS customer_count,
       sum(orders)::BIGINT AS order_count,
       sum(spend)::DECIMAL(28, 2) AS total_spend,
       avg(DATE '2024-12-31' - last_order_date) AS avg_recency_days,
       sum(spend)::DOUBLE / nullif((SELECT sum(spend) FROM metrics), 0)::DOUBLE AS spend_share
FROM scored
GROUP BY r_score, f_score, m_score
