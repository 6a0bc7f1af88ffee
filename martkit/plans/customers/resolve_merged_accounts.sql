-- Walks backwards from where chains end; whoever is never reached is on or before a loop.
WITH RECURSIVE ended(customer_id, survivor_id, hops) AS (
    SELECT customer_id, if(merged_into IS NULL, customer_id, NULL), if(merged_into IS NULL, 0, NULL)
    FROM shoppers
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT customer_id FROM shoppers)
    UNION ALL
    SELECT s.customer_id, survivor_id, hops + 1
    FROM shoppers s JOIN ended ON s.merged_into = ended.customer_id
)
SELECT s.customer_id,
       CASE WHEN survivor_id IS NOT NULL THEN 'resolved'
            WHEN ended.customer_id IS NOT NULL THEN 'dangling'
            ELSE 'loop' END AS outcome,
       survivor_id, hops
FROM shoppers s LEFT JOIN ended ON ended.customer_id = s.customer_id
