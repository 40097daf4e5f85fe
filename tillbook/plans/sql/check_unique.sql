WITH offered AS (
    SELECT 'email' AS column_name, message_id, email AS value FROM new_customers
    UNION SELECT 'phone_number', message_id, phone_number FROM new_customers
), held AS (
    SELECT 'email' AS column_name, email AS value, min(customer_id) AS stored_customer_id
    FROM customers GROUP BY email
    UNION SELECT 'phone_number', phone_number, min(customer_id) FROM customers GROUP BY phone_number
)
SELECT column_name, message_id, count(*) OVER (PARTITION BY column_name, value) AS incoming_holders,
       stored_customer_id
FROM offered LEFT JOIN held USING (column_name, value)
WHERE value IS NOT NULL
QUALIFY incoming_holders > 1 OR stored_customer_id IS NOT NULL
