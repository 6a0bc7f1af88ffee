WITH priced AS (
    SELECT *,
           if(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'),
              TRY_CAST(amount AS DECIMAL(18, 2)), NULL) AS price
    FROM sale_feed
), admitted AS (
    SELECT batch_date FROM priced
    GROUP BY batch_date
    HAVING count(sale_id) = count(*) AND count(price) * 10 >= count(*) * 9
), fact AS (
    SELECT * FROM priced JOIN admitted USING (batch_date)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT date_trunc('week', sold_at)::DATE AS week_start, category,
       count(*) AS sale_count,
       count(*) - count(price) AS unpriced_count,
       coalesce(sum(if(status = 'refunded', -price, price)), 0)::DECIMAL(28, 2) AS revenue
FROM fact LEFT JOIN products USING (product_id)
GROUP BY ALL
