WITH typed AS (
    SELECT *,
           if(regexp_full_match(quantity, ' *-?[0-9]{1,9} *'), TRY_CAST(quantity AS INT), NULL)
               AS typed_quantity,
           if(regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *'),
              TRY_CAST(amount AS DECIMAL(18, 2)), NULL) AS typed_amount,
           if(regexp_full_match(delivery_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                  AND NOT contains(delivery_date, '0000-'),
              TRY_CAST(delivery_date AS DATE), NULL) AS typed_date
    FROM sale_feed
    WHERE sale_id IS NOT NULL
)
SELECT record_id, sale_id, sold_at::DATE AS sale_date, typed_quantity AS quantity,
       typed_amount AS amount, typed_date AS delivery_date, coalesce(status, 'shipped') AS status,
       list_filter([
           if(typed_quantity IS NULL AND trim(typed.quantity, ' ') <> '', 'quantity', NULL),
           if(typed_amount IS NULL AND trim(typed.amount, ' ') <> '', 'amount', NULL),
           if(typed_date IS NULL AND trim(typed.delivery_date, ' ') <> '', 'delivery_date', NULL)
       ], lambda name: name IS NOT NULL) AS cast_errors
FROM typed
