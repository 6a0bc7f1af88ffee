WITH admitted AS (
    SELECT * FROM sale_feed
    QUALIFY 5 * count(*) FILTER (customer_id IS NULL) OVER (PARTITION BY batch_date)
        <= count(*) OVER (PARTITION BY batch_date)
), staged AS (
    SELECT *,
           if(stage >= 2 AND batch_date < '2024-12-01', replace(replace(amount, ' ', ''), ',', '.'),
              amount) AS amount_text
    FROM admitted, (VALUES (1), (2), (3), (4)) stages(stage)
    WHERE (stage = 4 OR batch_date < '2024-12-01')
      AND (stage < 3 OR batch_date NOT BETWEEN '2024-11-18' AND '2024-11-24')
), facts AS (
    SELECT * FROM staged
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
      AND regexp_full_match(amount_text, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
    QUALIFY row_number() OVER (
        PARTITION BY stage, sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT stage, sold_at::DATE AS sale_date, count(*) AS sale_count,
       sum(amount_text::DECIMAL(18, 2) * if(status = 'refunded', -1, 1))::DECIMAL(28, 2) AS revenue
FROM facts
GROUP BY ALL
