WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id)::INT AS attempts
    FROM api_responses
    QUALIFY attempts <= 3
), answers AS (
    SELECT url, attempts, http_status,
           if(http_status = 200 AND json_valid(body), body, NULL) -> '$.records' AS records
    FROM tries
    QUALIFY attempts = coalesce(min(attempts) FILTER (http_status = 200) OVER (PARTITION BY url),
                                max(attempts) OVER (PARTITION BY url))
), elements AS (
    SELECT url, generate_subscripts(records -> '$[*]', 1) AS record_no,
           unnest(records -> '$[*]') AS r
    FROM answers
    WHERE json_type(records) = 'ARRAY'
)
SELECT url, coalesce(record_no, 0)::INT AS record_no, attempts, http_status,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN json_type(records) IS DISTINCT FROM 'ARRAY' THEN 'bad_payload' END AS error,
       if(json_type(r, '$.sku') = 'VARCHAR', r ->> '$.sku', NULL) AS sku,
       if(json_type(r, '$.city') = 'VARCHAR', r ->> '$.city', NULL) AS city,
       TRY_CAST(if(json_type(r, '$.units') LIKE '%BIGINT', r ->> '$.units', NULL) AS BIGINT)
           AS units,
       TRY_CAST(if(json_type(r, '$.amount_cents') LIKE '%BIGINT', r ->> '$.amount_cents', NULL)
                AS BIGINT) AS amount_cents
FROM answers LEFT JOIN elements USING (url)
