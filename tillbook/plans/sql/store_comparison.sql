SELECT store_id, city, count(order_id) AS total_orders, coalesce(sum(total_amount), 0) AS revenue,
       avg(total_amount) AS avg_order_value,
       (total_orders - count(customer_id)) / nullif(total_orders, 0) AS guest_share,
       avg((status = 'Cancelled')::INTEGER) AS cancelled_share,
       rank() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC)::INTEGER AS revenue_rank
FROM stores LEFT JOIN store_orders USING (store_id)
GROUP BY store_id, city
