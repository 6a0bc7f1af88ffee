WITH fulfilled AS (
    SELECT o_custkey, o_orderdate, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM orders
    WHERE o_orderstatus = 'F' AND o_orderdate < '2001-08-02' AND abs(o_totalprice) < 1e15
), metrics AS (
    SELECT c_custkey AS customer_id,
           c_mktsegment AS segment,
           max(o_orderdate)::DATE AS last_order_date,
           count(o_custkey) AS order_count,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_spend
    FROM customer LEFT JOIN fulfilled ON o_custkey = c_custkey
    GROUP BY c_custkey, c_mktsegment
)
SELECT *,
       ntile(5) OVER (peers ORDER BY last_order_date NULLS FIRST, customer_id)::INT AS r_score,
       ntile(5) OVER (peers ORDER BY order_count, customer_id)::INT AS f_score,
       ntile(5) OVER (peers ORDER BY total_spend, customer_id)::INT AS m_score
FROM metrics
WINDOW peers AS (PARTITION BY segment)
