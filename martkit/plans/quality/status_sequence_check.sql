WITH steps AS (
    SELECT log_id, order_id,
           lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS previous_status,
           status
    FROM order_status_log
)
SELECT *,
       CASE WHEN previous_status IS NULL THEN if(status = 'new', NULL, 'bad_start')
            WHEN previous_status = status THEN 'repeated'
            WHEN [previous_status, status] NOT IN (
                ['new', 'paid'], ['paid', 'shipped'], ['shipped', 'closed'],
                ['new', 'cancelled'], ['paid', 'cancelled']) THEN 'bad_step' END AS problem
FROM steps
WHERE problem IS NOT NULL
