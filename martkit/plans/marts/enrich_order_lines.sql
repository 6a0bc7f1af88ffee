SELECT position_id, line.order_id, o.customer_id, segment, city_name, country, category, brand,
       c.city_id IS NOT NULL AND p.product_id IS NOT NULL AS complete
FROM order_positions line
LEFT JOIN shop_orders o ON o.order_id = line.order_id
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN cities c ON c.city_id = s.city_id
LEFT JOIN products p ON p.product_id = line.product_id
