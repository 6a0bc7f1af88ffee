WITH batches AS (
    SELECT batch_date,
           count(*) AS row_count,
           count(*) - count(sale_id) AS null_ids,
           count(*) FILTER (regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')) * 10
               < count(*) * 9 AS unreadable,
           count(customer_id) * 5 < count(*) * 4 AS anonymous,
           count(*) - count(DISTINCT record_id) AS repeats,
           count(f.product_id) - count(p.product_id) AS unknown_products
    FROM sale_feed f LEFT JOIN products p ON p.product_id = f.product_id
    GROUP BY batch_date
), outcomes AS (
    SELECT *,
           unnest(['sale_id_not_null', 'amount_mostly_readable', 'customer_mostly_filled',
                   'record_unique', 'product_exists']) AS check_name,
           unnest(['error', 'error', 'error', 'warn', 'warn']) AS severity,
           unnest([null_ids, unreadable::BIGINT, anonymous::BIGINT, repeats, unknown_products])
               AS violations
    FROM batches
)
SELECT batch_date, check_name, severity, row_count::VARCHAR AS observed, violations,
       violations = 0 AS passed,
       if(null_ids > 0 OR unreadable OR anonymous, 0, row_count) AS loaded_rows
FROM outcomes
