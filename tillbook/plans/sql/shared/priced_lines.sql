-- Each line message once, with its price in cents, or null if that can't be stored.
SELECT DISTINCT message_id, received_at, order_id, item_id, quantity,
       try_cast(price_at_time_of_order::VARCHAR AS DECIMAL(10, 2))::DECIMAL(20, 2) AS price
FROM new_order_items
