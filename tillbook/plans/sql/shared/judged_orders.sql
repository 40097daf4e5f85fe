-- Each order message once, with defaults and cents, and the first reason to reject it.
SELECT *,
       CASE WHEN order_id IS NULL OR store_id IS NULL OR order_timestamp IS NULL
                 OR sent_amount IS NULL OR status IS NULL THEN 'missing'
            WHEN total_amount IS NULL OR length(status) > 50 THEN 'bounds'
            WHEN store_id NOT IN (SELECT store_id FROM stores)
                 OR customer_id IS NOT NULL
                    AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'reference'
       END AS reason
FROM (SELECT DISTINCT message_id, order_id, customer_id, store_id,
             if(list_contains(omitted, 'order_timestamp'), received_at, order_timestamp)
                 AS order_timestamp,
             total_amount AS sent_amount,
             try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
             if(list_contains(omitted, 'status'), 'Pending', status) AS status
      FROM new_orders)
