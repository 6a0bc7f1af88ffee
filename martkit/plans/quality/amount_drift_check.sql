WITH records AS (
    SELECT DISTINCT record_id, batch_date, TRY_CAST(amount AS DECIMAL(18, 2)) AS amount
    FROM sale_feed
    WHERE regexp_full_match(amount, ' *-?[0-9]{1,12}(\.[0-9]{1,2})? *')
), bins(low, high) AS (
    VALUES (-1e13, 15), (15, 30), (30, 60), (60, 200), (200, 1e13)
), binned AS (
    SELECT batch_date, low, count(*) FILTER (amount >= low AND amount < high) AS own
    FROM records, bins
    GROUP BY batch_date, low
), with_week AS (
    SELECT *, coalesce(sum(own) OVER week, 0) AS earlier
    FROM binned
    WINDOW week AS (PARTITION BY low ORDER BY batch_date
                    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), shares AS (
    SELECT *,
           (own + 1) / (sum(own) OVER (PARTITION BY batch_date) + 5) AS p,
           (earlier + 1) / (sum(earlier) OVER (PARTITION BY batch_date) + 5) AS q
    FROM with_week
)
SELECT batch_date,
       sum(own)::BIGINT AS record_count,
       sum(earlier)::BIGINT AS baseline_count,
       if(baseline_count > 0, sum((p - q) * ln(p / q)), NULL) AS psi,
       psi > 0.25 AS drifted
FROM shares
GROUP BY batch_date
