WITH addresses AS (
    SELECT country, address, min(if(state_ts < '2024-07-01', 1, 2)) AS load_no
    FROM legacy_shipping
    GROUP BY country, address
)
SELECT row_number() OVER (ORDER BY load_no, country NULLS FIRST, address NULLS FIRST) AS address_id,
       country, address, load_no
FROM addresses
