SELECT row_id, shipment_id, state, state_ts, amount,
       dense_rank() OVER (ORDER BY priority NULLS FIRST, transfer NULLS FIRST) AS service_id,
       dense_rank() OVER (ORDER BY country NULLS FIRST, address NULLS FIRST) AS address_id
FROM legacy_shipping
