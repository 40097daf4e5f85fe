SELECT message_id, order_id,
       if(list_contains(omitted, 'order_timestamp'), received_at, order_timestamp) AS order_timestamp,
       if(list_contains(omitted, 'status'), 'Pending', status) AS status
FROM new_orders
