-- DuckDB's edit distance counts bytes, so the single edit is tried at every character instead.
WITH named AS (
    SELECT customer_id, birth_date, lower(trim(full_name, ' ')) AS name
    FROM shoppers
    WHERE name <> ''
)
SELECT a.customer_id, b.customer_id AS other_id, (a.name <> b.name)::INT AS distance
FROM named a JOIN named b ON a.birth_date = b.birth_date AND a.customer_id < b.customer_id
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i)
        AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
             OR substr(a.name, i + 1) = substr(b.name, i + 2))
    FOR i IN range(length(a.name) + 1)])
