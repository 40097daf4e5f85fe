SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS total_orders,
       count(*) FILTER (status = 'Cancelled') AS cancelled_orders, sum(total_amount) AS revenue
FROM {updated_orders}
GROUP BY ALL
