WITH links (table_name, column_name, row_key, missing_id) AS (
    SELECT 'item_ingredients', 'item_id', item_id || ':' || ingredient_id, item_id
    FROM item_ingredients ANTI JOIN menu_items USING (item_id)
    UNION SELECT 'item_ingredients', 'ingredient_id', item_id || ':' || ingredient_id, ingredient_id
    FROM item_ingredients ANTI JOIN ingredients USING (ingredient_id)
    UNION SELECT 'store_orders', 'customer_id', order_id::VARCHAR, customer_id
    FROM store_orders ANTI JOIN customers USING (customer_id)
    UNION SELECT 'store_orders', 'store_id', order_id::VARCHAR, store_id
    FROM store_orders ANTI JOIN stores USING (store_id)
    UNION SELECT 'order_items', 'order_id', order_item_id::VARCHAR, order_id
    FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION SELECT 'order_items', 'item_id', order_item_id::VARCHAR, item_id
    FROM order_items ANTI JOIN menu_items USING (item_id)
    UNION SELECT 'new_orders', 'customer_id', message_id::VARCHAR, customer_id
    FROM new_orders ANTI JOIN customers USING (customer_id)
    UNION SELECT 'new_orders', 'store_id', message_id::VARCHAR, store_id
    FROM new_orders ANTI JOIN stores USING (store_id)
    UNION SELECT 'new_order_items', 'order_id', message_id::VARCHAR, order_id
    FROM new_order_items ANTI JOIN store_orders USING (order_id) ANTI JOIN new_orders USING (order_id)
    UNION SELECT 'new_order_items', 'item_id', message_id::VARCHAR, item_id
    FROM new_order_items ANTI JOIN menu_items USING (item_id)
)
SELECT * FROM links WHERE missing_id IS NOT NULL
