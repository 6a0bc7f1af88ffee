WITH tries AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) <= 3
), report_pages AS (
    SELECT if(json_valid(body), body, NULL) AS page FROM tries
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1
), elements AS (
    SELECT TRY_CAST(page ->> '$.day' AS DATE) AS report_date, unnest(page -> '$.records[*]') AS r
    FROM report_pages
    WHERE json_type(page, '$.records') = 'ARRAY'
      AND regexp_full_match(page ->> '$.day', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), records AS (
    SELECT report_date,
           if(json_type(r, '$.sku') = 'VARCHAR', r ->> '$.sku', NULL) AS sku,
           TRY_CAST(if(json_type(r, '$.units') LIKE '%BIGINT', r ->> '$.units', NULL) AS BIGINT)
               AS units,
           TRY_CAST(if(json_type(r, '$.amount_cents') LIKE '%BIGINT', r ->> '$.amount_cents', NULL)
                    AS BIGINT) AS cents
    FROM elements
    WHERE report_date >= '0001-01-01'
), skus AS (
    SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
)
SELECT report_date, category,
       count(*) AS record_count,
       count(*) - count(product_id) AS unmatched_records,
       coalesce(sum(units), 0)::BIGINT AS units,
       (coalesce(sum(cents), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS revenue
FROM records LEFT JOIN skus USING (sku)
GROUP BY report_date, category
