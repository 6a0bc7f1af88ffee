WITH RECURSIVE survivors(customer_id, survivor_id) AS (
    SELECT customer_id, customer_id FROM shoppers WHERE merged_into IS NULL
    UNION ALL
    SELECT s.customer_id, survivor_id
    FROM shoppers s JOIN survivors ON s.merged_into = survivors.customer_id
)
SELECT order_id,
       coalesce(survivor_id, o.customer_id) AS customer_id,
       if(survivor_id <> o.customer_id, o.customer_id, NULL) AS former_customer_id
FROM shop_orders o LEFT JOIN survivors ON survivors.customer_id = o.customer_id
