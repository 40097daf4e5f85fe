-- The stored orders after all usable updates.
SELECT order_id, customer_id, store_id, order_timestamp,
       coalesce(new_amount, total_amount) AS total_amount,
       coalesce(new_status, status) AS status
FROM store_orders
LEFT JOIN (SELECT order_id,
                  last(status ORDER BY changed_at, message_id)
                      FILTER (status IS NOT NULL) AS new_status,
                  last(total_amount ORDER BY changed_at, message_id)
                      FILTER (total_amount IS NOT NULL) AS new_amount
           FROM order_updates
           WHERE changed_at IS NOT NULL AND coalesce(length(status), 0) <= 50
           GROUP BY order_id) USING (order_id)
