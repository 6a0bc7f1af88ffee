WITH newest AS (
    SELECT *,
           dense_rank() OVER (ORDER BY country NULLS FIRST, country_rate NULLS FIRST) AS country_id,
           dense_rank() OVER (ORDER BY transfer NULLS FIRST, transfer_rate NULLS FIRST)
               AS transfer_id,
           dense_rank() OVER (ORDER BY agreement NULLS FIRST) AS agreement_id,
           count(*) OVER (PARTITION BY shipment_id) AS history_rows,
           if(regexp_full_match(transfer, '[a-z]+:[a-z]+'), split(transfer, ':'), NULL)
               AS transfer_parts,
           if(regexp_full_match(agreement, 'AG-[0-9]+:[0-9]\.[0-9]{1,4}'),
              split(agreement, ':'), NULL) AS agreement_parts
    FROM legacy_shipping
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY state_ts DESC NULLS LAST, row_id DESC) = 1
)
SELECT shipment_id, order_id, amount, state, country_id, transfer_id, agreement_id,
       transfer_parts[1] AS transfer_type,
       transfer_parts[2] AS transfer_mode,
       agreement_parts[1] AS agreement_number,
       agreement_parts[2]::DECIMAL(6, 4) AS commission,
       history_rows
FROM newest
