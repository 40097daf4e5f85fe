SELECT hour(order_timestamp)::INTEGER AS order_hour, count(*) AS total_orders
FROM store_orders
GROUP BY ALL
ORDER BY total_orders DESC, order_hour
