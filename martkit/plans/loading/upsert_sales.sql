SELECT sale_id, record_id, sold_at, customer_id, amount, status,
       CASE WHEN batch_date < '2024-12-01' THEN 'kept'
            WHEN min(batch_date) OVER (PARTITION BY sale_id) < '2024-12-01' THEN 'replaced'
            ELSE 'added' END AS outcome
FROM sale_feed
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
