WITH spending AS (SELECT customer_id, sum(total_amount) AS spent FROM store_orders GROUP BY ALL)
SELECT customer_id, first_name, last_name, spent AS total_spent
FROM spending JOIN customers USING (customer_id)
ORDER BY spent DESC, customer_id
LIMIT 10
