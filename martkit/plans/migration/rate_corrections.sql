WITH rates(row_id, column_name, rate_of, rate) AS (
    SELECT row_id, 'transfer_rate', transfer, transfer_rate FROM legacy_shipping
    UNION ALL
    SELECT row_id, 'country_rate', country, country_rate FROM legacy_shipping
), usual AS (
    SELECT column_name, rate_of, rate AS usual_rate
    FROM rates
    GROUP BY column_name, rate_of, rate
    QUALIFY count(*) * 2 > sum(count(*)) OVER (PARTITION BY column_name, rate_of)
)
SELECT row_id, column_name, rate_of, rate AS found_rate, usual_rate
FROM rates JOIN usual USING (column_name, rate_of)
WHERE usual_rate IS NOT NULL AND rate IS DISTINCT FROM usual_rate
