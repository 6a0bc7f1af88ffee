WITH legacy AS (
    SELECT *, if(state_ts < '2024-07-01', 1, 2) AS run FROM legacy_shipping
), first_seen AS (
    SELECT *,
           min(run) OVER (PARTITION BY country, country_rate) AS country_run,
           min(run) OVER (PARTITION BY transfer, transfer_rate) AS transfer_run,
           min(run) OVER (PARTITION BY agreement) AS agreement_run
    FROM legacy
)
SELECT shipment_id, amount, state,
       dense_rank() OVER (ORDER BY country_run, country NULLS FIRST, country_rate NULLS FIRST)
           AS country_id,
       dense_rank() OVER (ORDER BY transfer_run, transfer NULLS FIRST, transfer_rate NULLS FIRST)
           AS transfer_id,
       dense_rank() OVER (ORDER BY agreement_run, agreement NULLS FIRST) AS agreement_id,
       count(*) OVER (PARTITION BY shipment_id) AS history_rows,
       CASE WHEN min(run) OVER (PARTITION BY shipment_id) = 2 THEN 'added'
            WHEN run = 2 THEN 'updated'
            ELSE 'kept' END AS outcome
FROM first_seen
QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY state_ts DESC NULLS LAST, row_id DESC) = 1
