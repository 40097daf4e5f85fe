-- Every sign-up row, copies included, with its contacts masked.
SELECT *,
       CASE WHEN at_sign > 1
            THEN left(email, 1) || repeat('*', at_sign - 2) || substr(email, at_sign)
            ELSE email END AS masked_email,
       CASE WHEN length(digits) > 4 THEN repeat('*', length(digits) - 4) || right(digits, 4)
            WHEN length(digits) > 0 THEN repeat('*', length(digits))
            ELSE phone_number END AS masked_phone
FROM (SELECT *,
             strpos(email, '@') AS at_sign,
             regexp_replace(phone_number, '\P{Nd}', '', 'g') AS digits
      FROM new_customers)
