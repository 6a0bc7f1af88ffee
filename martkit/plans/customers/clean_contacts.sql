SELECT customer_id,
       trim(regexp_replace(full_name, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' ') AS clean_name,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits,
       if(length(phone_digits) = 13,
          format('+{} ({}) {}-{}-{}', phone_digits[1:3], phone_digits[4:6], phone_digits[7:9],
                 phone_digits[10:11], phone_digits[12:13]),
          phone_digits) AS phone_formatted
FROM shoppers
