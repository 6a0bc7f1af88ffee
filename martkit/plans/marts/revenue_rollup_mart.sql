SELECT (3 - bit_count(grouping(country, region_name, city_name)))::INT AS depth,
       country, region_name, city_name,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM shop_orders LEFT JOIN shoppers USING (customer_id) LEFT JOIN cities USING (city_id)
WHERE status = 'closed'
GROUP BY ROLLUP (country, region_name, city_name)
HAVING count(*) > 0
