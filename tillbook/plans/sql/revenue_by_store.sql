SELECT store_id, city, revenue AS total_revenue
FROM stores
JOIN (SELECT store_id, sum(total_amount) AS revenue FROM store_orders GROUP BY ALL) USING (store_id)
ORDER BY revenue DESC, store_id
