WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM shoppers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM shoppers
    WHERE length(digits) = 13 AND digits <> '0000000000000'
), reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM shoppers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN contacts a ON a.customer_id = r.other_id
    JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
