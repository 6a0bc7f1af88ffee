WITH cells(table_name, column_name, is_null) AS (
    SELECT 'shoppers', unnest(['email', 'city_id', 'segment', 'registered_at']),
           unnest([email IS NULL, city_id IS NULL, segment IS NULL, registered_at IS NULL])
    FROM shoppers
    UNION ALL
    SELECT 'order_positions', unnest(['product_id', 'quantity', 'price']),
           unnest([product_id IS NULL, quantity IS NULL, price IS NULL])
    FROM order_positions
    UNION ALL
    SELECT 'legacy_shipping', unnest(['order_id', 'seller_id', 'amount', 'state', 'state_ts']),
           unnest([order_id IS NULL, seller_id IS NULL, amount IS NULL, state IS NULL,
                   state_ts IS NULL])
    FROM legacy_shipping
), required(table_name, column_name) AS (
    SELECT 'shoppers', unnest(['email', 'city_id', 'segment', 'registered_at'])
    UNION ALL
    SELECT 'order_positions', unnest(['product_id', 'quantity', 'price'])
    UNION ALL
    SELECT 'legacy_shipping', unnest(['order_id', 'seller_id', 'amount', 'state', 'state_ts'])
)
SELECT table_name,
       column_name || '_not_null' AS check_name,
       'error' AS severity,
       count(is_null)::VARCHAR AS observed,
       count(*) FILTER (is_null) AS violations,
       violations = 0 AS passed
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
