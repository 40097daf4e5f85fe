SELECT * REPLACE (if(customer_id IN (SELECT customer_id FROM delete_requests), NULL, customer_id)
                  AS customer_id)
FROM store_orders
