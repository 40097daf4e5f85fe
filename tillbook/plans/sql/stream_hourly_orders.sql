SELECT store_id, date_trunc('hour', order_timestamp) AS hour_start,
       count(DISTINCT order_id) AS total_orders
FROM new_orders
WHERE order_id IS NOT NULL AND store_id IS NOT NULL
  AND received_at <= order_timestamp + INTERVAL 24 HOUR
GROUP BY ALL
