WITH unpacked AS (
    SELECT row_id,
           regexp_extract(address, '^([0-9]{6}), ([^,]+), ([^,]+) ([0-9]+)(?:, apt ([0-9]+))?$',
                          ['postcode', 'city', 'street', 'house', 'apartment']) AS a,
           regexp_extract(priority, '^([0-9])-([A-Z ]+)$', ['level', 'label']) AS p
    FROM legacy_shipping
)
SELECT row_id,
       nullif(a.postcode, '') AS postcode,
       nullif(a.city, '') AS city,
       nullif(a.street, '') AS street,
       TRY_CAST(a.house AS INT) AS house,
       TRY_CAST(a.apartment AS INT) AS apartment,
       TRY_CAST(p.level AS INT) AS priority_level,
       nullif(p.label, '') AS priority_label
FROM unpacked
