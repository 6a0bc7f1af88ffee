WITH shipments AS (
    SELECT shipment_id, seller_id, planned_ts,
           round(amount::DECIMAL(28, 2) * (transfer_rate + country_rate), 2)::DECIMAL(28, 2)
               AS charge,
           min(state_ts) FILTER (state = 'booked') OVER shipment AS booked_ts,
           min(state_ts) FILTER (state = 'delivered') OVER shipment AS delivered_ts,
           count(*) FILTER (state = 'returned') OVER shipment > 0 AS was_returned
    FROM legacy_shipping
    WINDOW shipment AS (PARTITION BY shipment_id)
    QUALIFY row_number() OVER (shipment ORDER BY state_ts DESC NULLS LAST, row_id DESC) = 1
)
SELECT * EXCLUDE (was_returned),
       (delivered_ts::DATE - booked_ts::DATE)::INT AS delivery_days,
       delivered_ts > planned_ts AS is_late,
       (epoch_us(delivered_ts) - epoch_us(planned_ts)) // 3600000000 * is_late::INT AS delay_hours,
       was_returned
FROM shipments
