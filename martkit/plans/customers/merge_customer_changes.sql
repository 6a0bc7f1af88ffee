WITH deciding AS (
    SELECT * FROM shopper_updates
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_id, login, deciding.segment, deciding.city_id, update_id
FROM deciding LEFT JOIN shoppers USING (customer_id)
WHERE op <> 'D'
UNION ALL
SELECT customer_id, login, segment, city_id, NULL
FROM shoppers ANTI JOIN deciding USING (customer_id)
