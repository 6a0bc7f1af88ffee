WITH spenders AS (
    SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS spend
    FROM shop_orders
    WHERE status = 'closed' AND customer_id IS NOT NULL AND amount > 0
    GROUP BY customer_id
), ranked AS (
    SELECT *,
           row_number() OVER largest_first AS spend_rank,
           (sum(spend) OVER largest_first)::DECIMAL(28, 2) AS cumulative_spend
    FROM spenders
    WINDOW largest_first AS (ORDER BY spend DESC, customer_id)
)
SELECT *,
       CASE WHEN (cumulative_spend - spend) * 100 < sum(spend) OVER () * 80 THEN 'A'
            WHEN (cumulative_spend - spend) * 100 < sum(spend) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
