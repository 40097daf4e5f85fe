SELECT table_name, message_id, try_cast(sent::VARCHAR AS DECIMAL(10, 2)) AS amount,
       CASE WHEN sent IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unfit' ELSE 'ok' END AS outcome
FROM (SELECT 'new_orders' AS table_name, message_id, total_amount AS sent FROM new_orders
      UNION ALL
      SELECT 'new_order_items', message_id, price_at_time_of_order FROM new_order_items)
