WITH sales AS (
    SELECT *,
           regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *') AS readable,
           replace(replace(amount, ' ', ''), ',', '.') AS repaired
    FROM sale_feed
    WHERE sale_id IS NOT NULL
), first_fact AS (
    SELECT * FROM sales
    WHERE readable
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), new_fact AS (
    SELECT * FROM sales
    WHERE regexp_full_match(repaired, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT sale_id, new_fact.record_id, new_fact.repaired::DECIMAL(18, 2) AS amount,
       first_fact.record_id AS replaced_record_id
FROM new_fact LEFT JOIN first_fact USING (sale_id)
WHERE NOT new_fact.readable
