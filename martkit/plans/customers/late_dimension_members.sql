WITH completions AS (
    SELECT customer_id, received_at::DATE AS completed_on, segment, city_id
    FROM shopper_updates
    WHERE op IN ('I', 'U')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, update_id) = 1
)
SELECT customer_id, min(batch_date) AS first_seen, completed_on, segment, city_id,
       completed_on IS NULL AS is_placeholder,
       count(DISTINCT record_id) FILTER (completed_on IS NULL OR batch_date < completed_on)
           AS early_records
FROM (SELECT * FROM sale_feed ANTI JOIN shoppers USING (customer_id))
LEFT JOIN completions USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, completed_on, segment, city_id
