WITH numbered AS (
    SELECT url, http_status, if(http_status = 200 AND json_valid(body), body, NULL) AS page,
           row_number() OVER (PARTITION BY url ORDER BY response_id) AS n
    FROM api_responses
), answers AS (
    SELECT *,
           json_type(page, '$.records') = 'ARRAY'
               AND regexp_full_match(page ->> '$.day', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND TRY_CAST(page ->> '$.day' AS DATE) >= '0001-01-01' AS usable
    FROM numbered
), first_run AS (
    SELECT url, least(3, max(n), min(n) FILTER (http_status = 200)) AS used FROM answers GROUP BY url
), both_runs AS (
    SELECT url, used,
           if(bool_or(usable AND n = used), used,
              least(used + 3, max(n), min(n) FILTER (http_status = 200 AND n > used))) AS n
    FROM answers JOIN first_run USING (url)
    GROUP BY url, used
)
SELECT url, used::INT AS first_attempts, (n - used)::INT AS retry_attempts,
       CASE WHEN usable THEN if(n = used, 'loaded', 'recovered')
            WHEN http_status = 200 THEN 'bad_payload'
            ELSE 'request_failed' END AS outcome,
       if(usable, json_array_length(page, '$.records'), 0)::BIGINT AS record_count,
       (coalesce(if(usable, list_sum([
           TRY_CAST(r ->> '$.amount_cents' AS BIGINT) FOR r IN json_extract(page, '$.records[*]')
           IF json_type(r, '$.amount_cents') LIKE '%BIGINT']), NULL), 0)::DECIMAL(30, 0) * 0.01
       )::DECIMAL(28, 2) AS revenue
FROM both_runs JOIN answers USING (url, n)
