WITH accepted AS (
    SELECT sale_id, batch_date, record_id, sold_at::DATE AS day,
           TRY_CAST(amount AS DECIMAL(18, 2)) * if(status = 'refunded', -1, 1) AS value
    FROM sale_feed
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
      AND regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
), old_fact AS (
    SELECT * FROM accepted
    WHERE batch_date < '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), new_fact AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), entries AS (
    SELECT day, 'old' AS kind, value FROM old_fact
    UNION ALL
    SELECT day, 'new', value FROM new_fact
    UNION ALL
    SELECT day, 'late', value FROM new_fact ANTI JOIN old_fact USING (sale_id)
    UNION ALL
    SELECT n.day, if(n.day = o.day, 'corrected', 'in'), n.value - if(n.day = o.day, o.value, 0)
    FROM new_fact n JOIN old_fact o USING (sale_id)
    UNION ALL
    SELECT o.day, 'out', o.value FROM new_fact n JOIN old_fact o USING (sale_id) WHERE n.day <> o.day
)
SELECT day AS sale_date,
       sum(if(kind = 'old', value, 0))::DECIMAL(28, 2) AS old_revenue,
       sum(if(kind = 'late', value, 0))::DECIMAL(28, 2) AS late_sales,
       sum(if(kind = 'in', value, 0))::DECIMAL(28, 2) AS moved_in,
       sum(if(kind = 'out', value, 0))::DECIMAL(28, 2) AS moved_out,
       sum(if(kind = 'corrected', value, 0))::DECIMAL(28, 2) AS corrections,
       sum(if(kind = 'new', value, 0))::DECIMAL(28, 2) AS new_revenue
FROM entries
WHERE day < '2024-12-01'
GROUP BY day
