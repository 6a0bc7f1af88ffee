WITH outcomes(check_name, severity, row_count, violations) AS (
    SELECT 'customer_id_not_null', 'error', count(*), count(*) - count(customer_id) FROM shop_orders
    UNION ALL
    SELECT 'order_ts_not_null', 'error', count(*), count(*) - count(order_ts) FROM shop_orders
    UNION ALL
    SELECT 'amount_not_null', 'error', count(*), count(*) - count(amount) FROM shop_orders
    UNION ALL
    SELECT 'amount_not_negative', 'error', count(*), count(*) FILTER (amount < 0) FROM shop_orders
    UNION ALL
    SELECT 'customer_exists', 'error', count(*), count(o.customer_id) - count(s.customer_id)
    FROM shop_orders o LEFT JOIN shoppers s ON s.customer_id = o.customer_id
    UNION ALL
    SELECT 'order_exists', 'error', count(*), count(p.order_id) - count(o.order_id)
    FROM order_positions p LEFT JOIN shop_orders o ON o.order_id = p.order_id
    UNION ALL
    SELECT 'product_exists', 'error', count(*), count(p.product_id) - count(d.product_id)
    FROM order_positions p LEFT JOIN products d ON d.product_id = p.product_id
    UNION ALL
    SELECT 'status_known', 'warn', count(*),
           count(*) FILTER (status NOT IN ('new', 'paid', 'shipped', 'closed', 'cancelled'))
    FROM shop_orders
    UNION ALL
    SELECT 'payment_adds_up', 'warn', count(*), count(*) FILTER (amount <> payment + bonus_payment)
    FROM shop_orders
    UNION ALL
    SELECT 'discount_in_range', 'warn', count(*), count(*) FILTER (discount < 0 OR discount > price)
    FROM order_positions
    UNION ALL
    SELECT 'position_unique', 'warn', count(*), count(*) - count(DISTINCT (order_id, product_id))
    FROM order_positions
)
SELECT check_name, severity, row_count::VARCHAR AS observed, violations, violations = 0 AS passed
FROM outcomes
