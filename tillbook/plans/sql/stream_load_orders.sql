SELECT order_id, message_id, customer_id, store_id, order_timestamp, total_amount, status
FROM {inserted_orders}
