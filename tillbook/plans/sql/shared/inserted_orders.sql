-- The first valid message of each order that isn't stored yet.
SELECT * FROM {judged_orders}
WHERE reason IS NULL AND order_id NOT IN (SELECT order_id FROM store_orders)
QUALIFY message_id = min(message_id) OVER (PARTITION BY order_id)
