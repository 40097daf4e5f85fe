SELECT 'stores' AS table_name, store_id AS row_id, replace(address, chr(10), ', ') AS cleaned,
       contains(address, chr(10)) AS changed
FROM stores
UNION
SELECT 'new_customers', message_id, left(phone_number, 20), coalesce(length(phone_number) > 20, false)
FROM new_customers
