SELECT order_id, (order_id IN (SELECT order_id FROM store_orders))::BIGINT AS stored_rows,
       count(DISTINCT message_id) AS incoming_rows,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM new_orders
WHERE order_id IS NOT NULL
GROUP BY 1, 2
HAVING stored_rows + incoming_rows > 1
