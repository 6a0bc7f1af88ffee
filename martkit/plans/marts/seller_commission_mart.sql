WITH states AS (
    SELECT *, lower(regexp_replace(state, '[\s\pZ\x0B]', '', 'g')) AS tidy FROM legacy_shipping
), deliveries AS (
    SELECT shipment_id, min(state_ts) FILTER (tidy = 'delivered') AS delivered_ts
    FROM states
    GROUP BY shipment_id
    HAVING bool_or(tidy = 'delivered') AND NOT bool_or(tidy = 'returned')
), shipments AS (
    SELECT *,
           round(amount::DECIMAL(28, 2) * TRY_CAST(
               regexp_extract(agreement, '^AG-[0-9]+:([0-9]\.[0-9]{1,4})$', 1) AS DECIMAL(6, 4)), 2)
               AS due
    FROM legacy_shipping
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY state_ts DESC NULLS LAST, row_id DESC) = 1
)
SELECT date_trunc('month', delivered_ts)::DATE AS delivery_month, seller_id,
       count(*) AS shipments,
       count(*) - count(due) AS unbilled,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS turnover,
       coalesce(sum(due), 0)::DECIMAL(28, 2) AS commission_due
FROM shipments JOIN deliveries USING (shipment_id)
GROUP BY ALL
