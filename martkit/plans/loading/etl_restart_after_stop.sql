WITH feed AS (
    SELECT *, 1 + (batch_date >= '2024-12-01')::INT + (batch_date >= '2024-12-31')::INT AS run
    FROM sale_feed
), runs(run_no) AS (
    VALUES (1), (2), (3)
), facts AS (
    SELECT run_no, run, sold_at, min(run) OVER (PARTITION BY run_no, sale_id) AS first_run
    FROM runs JOIN feed ON run <= run_no
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, sale_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT run_no,
       (SELECT count(*) FROM feed WHERE feed.run = run_no) AS rows_read,
       count(*) FILTER (first_run = run_no) AS inserted,
       count(*) FILTER (run = run_no AND first_run < run_no) AS replaced,
       count(run) AS fact_rows,
       count(DISTINCT row(sold_at::DATE)) FILTER (run IS NOT NULL) AS mart_rows
FROM runs LEFT JOIN facts USING (run_no)
GROUP BY run_no
