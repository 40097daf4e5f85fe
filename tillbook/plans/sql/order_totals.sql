SELECT order_id, sum(charged) AS charged FROM {lines} GROUP BY order_id
