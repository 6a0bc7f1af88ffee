WITH of_2020 AS (
    SELECT * FROM shop_orders WHERE year(order_ts) = 2020
), outcomes(check_name, severity, row_count, all_true) AS (
    SELECT 'has_orders', 'error', 1, count(*) > 0 FROM shop_orders
    UNION ALL
    SELECT 'enough_buyers', 'error', 1, count(DISTINCT customer_id) > 10 FROM shop_orders
    UNION ALL
    SELECT 'amounts_sound', 'error', 1, sum(amount) <> 0 AND min(amount) >= 0 FROM shop_orders
    UNION ALL
    SELECT 'single_channel', 'warn', count(*), min(channel) <> ''
    FROM (SELECT DISTINCT channel FROM shop_orders)
    UNION ALL
    SELECT 'orders_in_2020', 'warn', 1, count(*) > 0 FROM of_2020
    UNION ALL
    SELECT 'revenue_in_2020', 'warn', 1, sum(amount) <> 0 FROM of_2020
    UNION ALL
    SELECT 'channels_in_2020', 'warn', count(*), min(channel) <> ''
    FROM (SELECT DISTINCT channel FROM of_2020)
)
SELECT check_name, severity, row_count::VARCHAR AS observed,
       if(row_count = 1 AND all_true, 0, 1)::BIGINT AS violations, violations = 0 AS passed
FROM outcomes
