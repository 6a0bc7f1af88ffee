WITH stays AS (
    SELECT order_id, status, changed_at::DATE AS entered,
           lead(changed_at::DATE, 1, DATE '9999-12-31')
               OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS left_on
    FROM order_status_log
), calendar AS (
    SELECT DATE '2024-01-01' + day_no::INT AS snapshot_date,
           unnest(['new', 'paid', 'shipped']) AS status
    FROM range(366) days(day_no)
)
SELECT snapshot_date, calendar.status,
       count(stays.order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS backlog_amount
FROM calendar
LEFT JOIN stays
       ON stays.status = calendar.status AND entered <= snapshot_date AND snapshot_date < left_on
LEFT JOIN shop_orders o ON o.order_id = stays.order_id
GROUP BY ALL
