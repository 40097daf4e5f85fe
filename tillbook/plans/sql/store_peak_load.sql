SELECT store_id, isodow(order_timestamp)::INTEGER AS weekday, count(*) AS total_orders,
       max(orders) AS peak_orders,
       first(order_timestamp ORDER BY orders DESC, order_timestamp) AS peak_start
FROM (SELECT *,
             count(*) OVER (PARTITION BY store_id ORDER BY epoch_us(order_timestamp)
                            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS orders
      FROM store_orders)
GROUP BY ALL
