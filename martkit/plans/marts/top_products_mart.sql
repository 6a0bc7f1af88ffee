WITH sold AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, category, product_id,
           sum(quantity)::BIGINT AS units,
           sum((price::DECIMAL(24, 2) - coalesce(discount, 0)) * quantity) AS revenue
    FROM order_positions JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE status = 'closed' AND order_ts IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
       row_number() OVER (peers ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, units, revenue,
       sum(revenue) OVER peers AS category_revenue
FROM sold
WINDOW peers AS (PARTITION BY order_month, category)
QUALIFY place <= 5
