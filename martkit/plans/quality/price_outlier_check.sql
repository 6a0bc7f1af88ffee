WITH quartiles AS (
    SELECT product_id,
           list(price ORDER BY price)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(price ORDER BY price)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM order_positions
    WHERE price IS NOT NULL
    GROUP BY product_id
    HAVING count(*) >= 8
)
SELECT position_id, product_id, price, q1, q3, if(price < q1, 'low', 'high') AS side
FROM order_positions JOIN quartiles USING (product_id)
WHERE price NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
