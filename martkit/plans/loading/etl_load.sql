WITH accepted AS (
    SELECT * FROM sale_feed
    WHERE sale_id IS NOT NULL AND sold_at IS NOT NULL
      AND regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
), first_runs AS (
    SELECT city_name,
           min((batch_date >= '2024-12-01')::INT + (batch_date >= '2024-12-31')::INT) AS run
    FROM accepted
    GROUP BY city_name
), dimension AS (
    SELECT city_name, row_number() OVER (ORDER BY run, city_name NULLS FIRST) AS city_key
    FROM first_runs
), fact AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT sold_at::DATE AS sale_date, city_key, dimension.city_name,
       count(*) AS sale_count,
       count(DISTINCT customer_id) AS buyers,
       sum(amount::DECIMAL(18, 2) * if(status = 'refunded', -1, 1))::DECIMAL(28, 2) AS revenue
FROM fact JOIN dimension ON dimension.city_name IS NOT DISTINCT FROM fact.city_name
GROUP BY ALL
