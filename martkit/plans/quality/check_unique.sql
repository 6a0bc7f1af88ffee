WITH counts(table_name, row_count, key_count) AS (
    SELECT 'shoppers', count(*), count(DISTINCT row(login)) FROM shoppers
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT row(sku)) FROM products
    UNION ALL
    SELECT 'order_status_log', count(*), count(DISTINCT row(order_id, status, changed_at))
    FROM order_status_log
    UNION ALL
    SELECT 'legacy_shipping', count(*), count(DISTINCT row(shipment_id, state, state_ts))
    FROM legacy_shipping
    UNION ALL
    SELECT 'sale_feed', count(*), count(DISTINCT row(record_id)) FROM sale_feed
)
SELECT table_name, 'business_key_unique' AS check_name, 'error' AS severity,
       row_count::VARCHAR AS observed, row_count - key_count AS violations, violations = 0 AS passed
FROM counts
