SELECT order_id, amount, ntile(10) OVER (ORDER BY amount, order_id)::INT AS decile
FROM shop_orders
WHERE amount IS NOT NULL
