WITH totals AS (
    SELECT count(*) AS orders,
           count(*) - count(customer_id) AS null_customers,
           coalesce(sum(amount), 0) AS billed,
           coalesce(sum(payment), 0) + coalesce(sum(bonus_payment), 0) AS paid,
           (SELECT count(DISTINCT order_id) FROM order_status_log) AS logged
    FROM shop_orders
), outcomes(check_name, observed, matches) AS (
    SELECT 'null_customers', null_customers::VARCHAR, null_customers = 0 FROM totals
    UNION ALL
    SELECT 'order_total', billed::VARCHAR, abs(billed - paid) * 20 <= abs(paid) FROM totals
    UNION ALL
    SELECT 'logged_orders', logged::VARCHAR, abs(logged - orders) * 1000 <= orders FROM totals
    UNION ALL
    SELECT 'last_batch', max(batch_date)::VARCHAR, max(batch_date) = '2024-12-31' FROM sale_feed
    UNION ALL
    SELECT 'only_status', if(count(DISTINCT status) = 1, min(status), NULL),
           bool_and(status = 'shipped')
    FROM sale_feed
)
SELECT check_name, 'error' AS severity, observed, if(matches, 0, 1)::BIGINT AS violations,
       violations = 0 AS passed
FROM outcomes
