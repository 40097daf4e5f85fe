SELECT sum(quantity * price)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM order_items JOIN {menu} USING (item_id) JOIN store_orders USING (order_id)
