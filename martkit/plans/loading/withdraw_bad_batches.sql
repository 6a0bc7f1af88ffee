WITH fact AS (
    SELECT * FROM sale_feed
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), repaired AS (
    SELECT * FROM sale_feed
    WHERE batch_date NOT BETWEEN '2024-11-18' AND '2024-11-24'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT sale_id, fact.record_id AS withdrawn_record_id,
       if(repaired.record_id IS NULL, 'removed', 'restored') AS outcome,
       repaired.record_id, repaired.sold_at, repaired.amount
FROM fact LEFT JOIN repaired USING (sale_id)
WHERE fact.batch_date BETWEEN '2024-11-18' AND '2024-11-24'
