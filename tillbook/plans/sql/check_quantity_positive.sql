SELECT DISTINCT message_id, order_id, item_id, quantity FROM new_order_items WHERE quantity <= 0
