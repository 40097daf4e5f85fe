SELECT store_id, count(DISTINCT order_id) AS total_orders, count(*) AS total_lines,
       sum(quantity * price) AS revenue
FROM {priced_lines}
JOIN (SELECT order_id, arg_min(store_id, message_id) AS store_id
      FROM new_orders WHERE store_id IS NOT NULL GROUP BY order_id) USING (order_id)
WHERE quantity > 0 AND price IS NOT NULL
GROUP BY store_id
