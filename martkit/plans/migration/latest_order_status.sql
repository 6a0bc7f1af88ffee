SELECT order_id, log_id, status, changed_at
FROM order_status_log
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, log_id DESC) = 1
