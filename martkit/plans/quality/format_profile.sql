WITH cells AS (
    SELECT batch_date,
           unnest(['quantity', 'amount', 'delivery_date']) AS column_name,
           unnest([quantity, amount, delivery_date]) AS cell
    FROM sale_feed
)
SELECT column_name,
       regexp_replace(regexp_replace(cell, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
       count(*) AS row_count,
       min(batch_date) AS first_batch,
       min(cell) AS example
FROM cells
GROUP BY ALL
