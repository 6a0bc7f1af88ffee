WITH sales AS (
    SELECT *, sold_at::DATE AS sale_date FROM sale_feed
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
), old_fact AS (
    SELECT * FROM sales
    WHERE batch_date < '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), new_fact AS (
    SELECT * FROM sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), touched AS (
    SELECT sale_date FROM old_fact ANTI JOIN new_fact USING (record_id)
    UNION
    SELECT sale_date FROM new_fact ANTI JOIN old_fact USING (record_id)
)
SELECT sale_date, category,
       count(*) AS sale_count,
       count(DISTINCT customer_id) AS buyers,
       sum(if(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'),
              TRY_CAST(amount AS DECIMAL(18, 2)), 0))::DECIMAL(28, 2) AS gross,
       sale_date IN (SELECT sale_date FROM touched) AS recomputed
FROM new_fact LEFT JOIN products USING (product_id)
GROUP BY sale_date, category
