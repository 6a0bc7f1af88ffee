WITH records AS (
    SELECT *, count(*) AS copies FROM sale_feed GROUP BY ALL
), judged AS (
    SELECT record_id, batch_date, amount, copies,
           coalesce(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'), false)
               AS readable,
           list_filter([
               if(sale_id IS NULL, 'no_sale_id', NULL),
               if(sold_at IS NULL, 'no_time', NULL),
               if(sold_at::DATE > batch_date, 'future_sale', NULL),
               if(r.customer_id IS NOT NULL AND s.customer_id IS NULL, 'unknown_customer', NULL),
               if(r.product_id IS NOT NULL AND p.product_id IS NULL, 'unknown_product', NULL),
               if(NOT readable, 'bad_amount', NULL),
               if(readable AND TRY_CAST(amount AS DECIMAL(18, 2)) < 0, 'negative_amount', NULL)
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM records r
    LEFT JOIN shoppers s ON s.customer_id = r.customer_id
    LEFT JOIN products p ON p.product_id = r.product_id
)
SELECT * EXCLUDE (readable) FROM judged WHERE len(reasons) > 0
