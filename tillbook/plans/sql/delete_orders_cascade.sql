SELECT * FROM order_items ANTI JOIN delete_requests USING (order_id)
