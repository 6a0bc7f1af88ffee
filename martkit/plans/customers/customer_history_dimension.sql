WITH changes AS (
    SELECT * FROM shopper_updates
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM changes
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY op = 'D'
         OR lag(op, 1, 'D') OVER in_time = 'D'
         OR lag(segment) OVER in_time IS DISTINCT FROM segment
         OR lag(city_id) OVER in_time IS DISTINCT FROM city_id
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY changed_at)::INT AS version_no,
       segment, city_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE op <> 'D'
