WITH metrics AS (
    SELECT s.customer_id,
           max(o.order_ts)::DATE AS last_order_date,
           (DATE '2024-12-31' - max(o.order_ts)::DATE)::INT AS recency_days,
           count(o.order_id) AS order_count,
           coalesce(sum(o.amount), 0)::DECIMAL(28, 2) AS total_spend
    FROM shoppers s
    LEFT JOIN shop_orders o
           ON o.customer_id = s.customer_id
          AND o.status = 'closed' AND o.order_ts < '2025-01-01' AND o.amount >= 0
    GROUP BY s.customer_id
), scored AS (
    SELECT *,
           ntile(5) OVER (ORDER BY last_order_date NULLS FIRST, customer_id)::INT AS r_score,
           ntile(5) OVER (ORDER BY order_count, customer_id)::INT AS f_score,
           ntile(5) OVER (ORDER BY total_spend, customer_id)::INT AS m_score
    FROM metrics
)
SELECT *, concat_ws('-', r_score, f_score, m_score) AS rfm_code FROM scored
