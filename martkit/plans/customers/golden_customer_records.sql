WITH RECURSIVE accounts AS (
    SELECT customer_id, registered_at, city_id,
           if(regexp_full_match(full_name, '(?i)[^\pL\pN]*(n/?a|none|null|unknown)?[^\pL\pN]*'),
              NULL, full_name) AS full_name,
           if(regexp_matches(email, '[^@ ]@[^@ ]'), email, NULL) AS email,
           if(regexp_full_match(phone, '(\D*\d){13}\D*') AND regexp_matches(phone, '[1-9]'),
              phone, NULL) AS phone,
           nullif(birth_date, '1970-01-01') AS birth_date,
           if(regexp_full_match(segment, '(?i)[^\pL\pN]*(n/?a|none|null|unknown)?[^\pL\pN]*'),
              NULL, segment) AS segment
    FROM shoppers
), links AS (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM accounts a
    JOIN accounts b
      ON (lower(trim(a.email, ' ')) = lower(trim(b.email, ' '))
          OR regexp_replace(a.phone, '\D', '', 'g') = regexp_replace(b.phone, '\D', '', 'g'))
     AND (lower(trim(a.full_name, ' ')) = lower(trim(b.full_name, ' '))
          OR a.birth_date = b.birth_date)
), reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT r.customer_id, l.other_id FROM reachable r JOIN links l ON l.customer_id = r.other_id
), grouped AS (
    SELECT *, row_number() OVER (ORDER BY registered_at DESC NULLS LAST, customer_id DESC) AS age
    FROM accounts
    JOIN (SELECT customer_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
        USING (customer_id)
)
SELECT group_id, count(*) AS accounts, min(registered_at) AS first_registered_at,
       arg_min(full_name, age) AS full_name,
       arg_min(email, age) AS email,
       arg_min(phone, age) AS phone,
       arg_min(birth_date, age) AS birth_date,
       arg_min(city_id, age) AS city_id,
       arg_min(segment, age) AS segment
FROM grouped
GROUP BY group_id
