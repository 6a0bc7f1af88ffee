WITH outcomes(table_name, check_name, severity, row_count, violations) AS (
    SELECT 'legacy_shipping', 'order_exists', 'error', count(*),
           count(l.order_id) - count(o.order_id)
    FROM legacy_shipping l LEFT JOIN shop_orders o ON o.order_id = l.order_id
    UNION ALL
    SELECT 'legacy_shipping', 'order_of_customer', 'warn', count(*),
           count(l.order_id) FILTER (l.customer_id IS NOT NULL) - count(o.order_id)
    FROM legacy_shipping l
    LEFT JOIN shop_orders o ON o.order_id = l.order_id AND o.customer_id = l.customer_id
    UNION ALL
    SELECT 'order_status_log', 'order_exists', 'error', count(*),
           count(l.order_id) - count(o.order_id)
    FROM order_status_log l LEFT JOIN shop_orders o ON o.order_id = l.order_id
)
SELECT table_name, check_name, severity, row_count::VARCHAR AS observed, violations,
       violations = 0 AS passed
FROM outcomes
