WITH names(name) AS (
    VALUES ('shipment_id'), ('seller_id'), ('agreement'), ('transfer'), ('transfer_rate'),
           ('country'), ('country_rate'), ('amount')
), cells AS (
    SELECT row_id, name, to_json(legacy_shipping) ->> name AS cell FROM legacy_shipping, names
), combinations AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(*) AS row_count
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY a.name, b.name, a.cell, b.cell
), per_value AS (
    SELECT determinant, dependent, count(*) AS partners,
           sum(row_count) - max(row_count) AS violating
    FROM combinations
    GROUP BY determinant, dependent, cell
)
SELECT a.name AS determinant, b.name AS dependent,
       count(partners) AS determinant_values,
       count(*) FILTER (partners > 1) AS conflicting_values,
       coalesce(sum(violating), 0)::BIGINT AS violating_rows,
       violating_rows = 0 AS holds
FROM names a
JOIN names b ON a.name <> b.name
LEFT JOIN per_value v ON v.determinant = a.name AND v.dependent = b.name
GROUP BY a.name, b.name
