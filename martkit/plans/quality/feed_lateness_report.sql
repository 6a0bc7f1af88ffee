WITH records AS (
    SELECT DISTINCT record_id, batch_date, batch_date - sold_at::DATE AS days_late FROM sale_feed
)
SELECT batch_date,
       count(*) AS record_count,
       count(*) FILTER (days_late IS NULL) AS undated,
       count(*) FILTER (days_late < 0) AS future,
       count(*) FILTER (days_late = 0) AS same_day,
       count(*) FILTER (days_late BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (days_late > 7) AS older,
       (list(days_late ORDER BY days_late) FILTER (days_late >= 0))
           [(95 * count(*) FILTER (days_late >= 0) + 99) // 100]::INT AS p95_lag,
       count(DISTINCT days_late) AS dates_touched
FROM records
GROUP BY batch_date
