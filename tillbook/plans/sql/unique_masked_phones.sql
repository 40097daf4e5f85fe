SELECT message_id, masked_phone, place > 1 AND masked_phone IS NOT NULL AS numbered,
       CASE WHEN NOT numbered THEN masked_phone
            WHEN regexp_matches(masked_phone, '\p{Nd}') THEN masked_phone || number
            ELSE masked_phone || left(number, 4) || '0' || substr(number, 5) END AS unique_phone
FROM (SELECT *, row_number() OVER (PARTITION BY masked_phone ORDER BY message_id) AS place,
             (998 + place)::VARCHAR AS number
      FROM (SELECT DISTINCT message_id, masked_phone FROM {masked_signups}))
