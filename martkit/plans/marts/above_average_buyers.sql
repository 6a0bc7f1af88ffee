SELECT customer_id, city_id,
       sum(amount)::DECIMAL(28, 2) AS spend,
       count(*) OVER (PARTITION BY city_id) AS city_buyers,
       (sum(sum(amount)) OVER (PARTITION BY city_id))::DECIMAL(28, 2) AS city_spend
FROM shop_orders JOIN shoppers USING (customer_id)
WHERE status = 'closed' AND amount IS NOT NULL
GROUP BY customer_id, city_id
QUALIFY spend * city_buyers > city_spend
