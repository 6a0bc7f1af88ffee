WITH calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
               AS batch_date
    FROM sale_feed
), sizes AS (
    SELECT batch_date, count(record_id) AS row_count, count(DISTINCT record_id) AS record_count
    FROM calendar LEFT JOIN sale_feed USING (batch_date)
    GROUP BY batch_date
), compared AS (
    SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS baseline
    FROM sizes
    WINDOW week AS (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN baseline IS NULL THEN 'no_baseline'
            WHEN row_count * 2 < baseline THEN 'low'
            WHEN row_count * 2 > baseline * 3 THEN 'high'
            ELSE 'ok' END AS verdict
FROM compared
