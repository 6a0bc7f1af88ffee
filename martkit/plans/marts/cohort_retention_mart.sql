WITH taken AS (
    SELECT *,
           date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders
    WHERE status = 'closed' AND customer_id IS NOT NULL AND order_ts < '2025-01-01'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM taken GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM taken JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
