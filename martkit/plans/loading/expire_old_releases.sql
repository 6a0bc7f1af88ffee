WITH facts AS (
    SELECT *
    FROM sale_feed
    JOIN (VALUES (3, DATE '2024-12-01'), (4, DATE '2024-12-31'), (5, DATE 'infinity'))
        releases(release_no, loaded_before) ON batch_date < loaded_before
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
      AND regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
    QUALIFY row_number() OVER (
        PARTITION BY release_no, sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT release_no, sold_at::DATE AS sale_date, count(*) AS sale_count,
       sum(amount::DECIMAL(18, 2) * if(status = 'refunded', -1, 1))::DECIMAL(28, 2) AS revenue
FROM facts
GROUP BY ALL
