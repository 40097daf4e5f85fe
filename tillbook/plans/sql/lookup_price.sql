SELECT message_id, order_id, item_id, quantity, price::DECIMAL(10, 2) AS menu_price,
       (quantity * price)::DECIMAL(38, 2) AS list_amount
FROM new_order_items LEFT JOIN {menu} USING (item_id)
