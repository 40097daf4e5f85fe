SELECT order_item_id, order_id, date_trunc('month', order_timestamp)::DATE AS order_month,
       order_timestamp, status, customer_id, store_id, city, item_id, name AS menu_item, category,
       size, quantity, charged::DECIMAL(38, 2) AS line_revenue,
       (quantity * price)::DECIMAL(38, 2) AS list_revenue
FROM {lines}
JOIN store_orders USING (order_id)
JOIN stores USING (store_id)
JOIN {menu} USING (item_id)
