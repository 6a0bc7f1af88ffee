WITH figures AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'least': min(COLUMNS(*))::VARCHAR,
        'greatest': max(COLUMNS(*))::VARCHAR
    }
    FROM shop_orders
)
SELECT column_name, f.row_count, f.null_count, f.distinct_count,
       if(column_name = 'order_ts', f.least[:19], f.least) AS min_value,
       if(column_name = 'order_ts', f.greatest[:19], f.greatest) AS max_value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE f)
