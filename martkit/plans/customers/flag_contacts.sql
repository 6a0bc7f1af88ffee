SELECT customer_id,
       regexp_full_match(email, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS email_ok,
       regexp_full_match(phone, '\+[0-9]{13}') AS phone_canonical,
       regexp_matches(full_name, '[\x{0400}-\x{04FF}]') AS name_has_cyrillic
FROM shoppers
