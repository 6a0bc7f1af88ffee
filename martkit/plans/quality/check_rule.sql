WITH outcomes(check_name, severity, row_count, violations) AS (
    SELECT 'amount_positive', 'error', count(*), count(*) FILTER (amount <= 0) FROM legacy_shipping
    UNION ALL
    SELECT 'state_known', 'error', count(*),
           count(*) FILTER (
               state NOT IN ('booked', 'packed', 'in_transit', 'delivered', 'returned'))
    FROM legacy_shipping
    UNION ALL
    SELECT 'rates_below_amount', 'error', count(*),
           count(*) FILTER (transfer_rate + country_rate >= 1)
    FROM legacy_shipping
    UNION ALL
    SELECT 'transfer_well_formed', 'warn', count(*),
           count(*) FILTER (NOT regexp_full_match(transfer, '[a-z]+:[a-z]+'))
    FROM legacy_shipping
    UNION ALL
    SELECT 'agreement_well_formed', 'warn', count(*),
           count(*) FILTER (NOT regexp_full_match(agreement, 'AG-[0-9]+:[0-9]\.[0-9]{1,4}'))
    FROM legacy_shipping
)
SELECT 'legacy_shipping' AS table_name, check_name, severity, row_count::VARCHAR AS observed,
       violations, violations = 0 AS passed
FROM outcomes
