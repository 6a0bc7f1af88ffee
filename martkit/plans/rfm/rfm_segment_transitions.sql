WITH quarters(as_of) AS (
    VALUES (DATE '2024-03-31'), (DATE '2024-06-30'), (DATE '2024-09-30'), (DATE '2024-12-31')
), scored AS (
    SELECT as_of, s.customer_id, count(o.order_id) AS orders,
           ntile(5) OVER (peers ORDER BY max(o.order_ts)::DATE NULLS FIRST, s.customer_id) AS r,
           ntile(5) OVER (peers ORDER BY count(o.order_id), s.customer_id) AS f
    FROM shoppers s
    JOIN quarters ON s.registered_at IS NULL OR s.registered_at::DATE <= as_of
    LEFT JOIN (SELECT * FROM shop_orders WHERE status = 'closed' AND amount >= 0) o
           ON o.customer_id = s.customer_id AND o.order_ts::DATE <= as_of
    GROUP BY as_of, s.customer_id
    WINDOW peers AS (PARTITION BY as_of)
), named AS (
    SELECT *,
           CASE WHEN orders = 0 THEN 'never_bought'
                WHEN r < 3 THEN if(f < 3, 'dormant', 'at_risk')
                WHEN f < 3 THEN 'promising'
                WHEN least(r, f) = 3 THEN 'loyal'
                ELSE 'champion' END AS segment
    FROM scored
), moves AS (
    SELECT as_of, lag(segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS from_segment,
           segment AS to_segment
    FROM named
)
SELECT *, count(*) AS customers FROM moves WHERE from_segment IS NOT NULL GROUP BY ALL
