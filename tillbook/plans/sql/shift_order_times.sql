SELECT order_id, order_timestamp,
       order_timestamp - INTERVAL 365 DAY - INTERVAL 86399 SECOND AS shifted_timestamp
FROM store_orders
