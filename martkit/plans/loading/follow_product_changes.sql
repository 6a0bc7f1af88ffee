WITH runs(run_no, received_before) AS (
    VALUES (1, TIMESTAMP '2024-12-01'), (2, TIMESTAMP '2024-12-31'), (3, TIMESTAMP 'infinity')
), applied AS (
    SELECT * FROM product_updates JOIN runs ON received_at < received_before
    QUALIFY row_number() OVER (
        PARTITION BY run_no, product_id ORDER BY changed_at DESC, update_id DESC) = 1
), sales AS (
    SELECT * FROM sale_feed
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
), classed AS (
    SELECT r.run_no, sale_id, sold_at::DATE AS sale_date, customer_id, amount,
           if(a.update_id IS NULL, p.category, a.category) AS category
    FROM sales s
    CROSS JOIN runs r
    LEFT JOIN applied a ON a.run_no = r.run_no AND a.product_id = s.product_id
    LEFT JOIN products p ON p.product_id = s.product_id
), computed AS (
    SELECT sale_date, run_no FROM classed
    QUALIFY run_no = 1
        OR category IS DISTINCT FROM lag(category) OVER (PARTITION BY sale_id ORDER BY run_no)
)
SELECT sale_date, category,
       count(*) AS sale_count,
       count(DISTINCT customer_id) AS buyers,
       sum(if(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'),
              TRY_CAST(amount AS DECIMAL(18, 2)), 0))::DECIMAL(28, 2) AS gross,
       last_run AS run_no
FROM classed
JOIN (SELECT sale_date, max(run_no) AS last_run FROM computed GROUP BY ALL) USING (sale_date)
WHERE classed.run_no = 3
GROUP BY sale_date, category, last_run
