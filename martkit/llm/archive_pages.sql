WITH payloads AS (
    SELECT page_id,
           url,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to,
       replace(replace(coalesce(url, 'about:blank'), chr(13), '%0D'), chr(10), '%0A') AS url,
       true AS intact
FROM referred
