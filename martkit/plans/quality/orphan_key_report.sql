WITH children(child_table, child_column, missing_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id
    FROM shop_orders ANTI JOIN shoppers USING (customer_id)
    UNION ALL
    SELECT 'sale_feed', 'customer_id', customer_id
    FROM sale_feed ANTI JOIN shoppers USING (customer_id)
    UNION ALL
    SELECT 'order_positions', 'order_id', order_id
    FROM order_positions ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_status_log', 'order_id', order_id
    FROM order_status_log ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'legacy_shipping', 'order_id', order_id
    FROM legacy_shipping ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_positions', 'product_id', product_id
    FROM order_positions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'sale_feed', 'product_id', product_id
    FROM sale_feed ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'shoppers', 'city_id', city_id
    FROM shoppers ANTI JOIN cities USING (city_id)
)
SELECT *, count(*) AS row_count FROM children WHERE missing_id IS NOT NULL GROUP BY ALL
