SELECT order_id, customer_id, store_id, order_timestamp,
       coalesce(charged, stored.total_amount) AS total_amount, status,
       coalesce(charged <> stored.total_amount, false) AS changed
FROM store_orders AS stored
LEFT JOIN (SELECT order_id, try_cast(sum(charged) AS DECIMAL(10, 2)) AS charged
           FROM {lines} GROUP BY order_id) USING (order_id)
