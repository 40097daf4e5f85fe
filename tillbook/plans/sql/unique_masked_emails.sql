SELECT message_id, masked_email,
       coalesce(place > 1 AND contains(masked_email, '@'), false) AS numbered,
       if(numbered, regexp_replace(masked_email, '@', '+' || (998 + place) || '@'), masked_email)
           AS unique_email
FROM (SELECT *, row_number() OVER (PARTITION BY masked_email ORDER BY message_id) AS place
      FROM (SELECT DISTINCT message_id, masked_email FROM {masked_signups}))
