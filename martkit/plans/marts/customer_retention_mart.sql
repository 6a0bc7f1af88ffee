WITH newest AS (
    SELECT * FROM sale_feed
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), sales AS (
    SELECT customer_id,
           date_trunc('week', sold_at)::DATE AS week_start,
           if(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'),
              TRY_CAST(amount AS DECIMAL(18, 2)), 0) AS worth,
           status IS NOT DISTINCT FROM 'refunded' AS refund
    FROM newest
    WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL
), classed AS (
    SELECT *,
           CASE WHEN refund THEN 'refund'
                WHEN week_start = min(week_start) FILTER (NOT refund)
                                  OVER (PARTITION BY customer_id) THEN 'new'
                ELSE 'returning' END AS kind
    FROM sales
)
SELECT week_start,
       count(DISTINCT customer_id) FILTER (kind = 'new') AS new_customers,
       count(DISTINCT customer_id) FILTER (kind = 'returning') AS returning_customers,
       count(DISTINCT customer_id) FILTER (kind = 'refund') AS refunded_customers,
       sum(if(kind = 'new', worth, 0))::DECIMAL(28, 2) AS new_revenue,
       sum(if(kind = 'returning', worth, 0))::DECIMAL(28, 2) AS returning_revenue,
       sum(if(kind = 'refund', worth, 0))::DECIMAL(28, 2) AS refunded_amount
FROM classed
GROUP BY week_start
