SELECT 'stores' AS table_name, store_id AS row_id, child_rows, count(DISTINCT message_id) AS requests
FROM (SELECT store_id, count(*) AS child_rows FROM store_orders GROUP BY 1)
JOIN delete_requests USING (store_id) GROUP BY 2, 3
UNION ALL
SELECT 'ingredients', ingredient_id, child_rows, count(DISTINCT message_id)
FROM (SELECT ingredient_id, count(*) AS child_rows FROM item_ingredients GROUP BY 1)
JOIN delete_requests USING (ingredient_id) GROUP BY 2, 3
UNION ALL
SELECT 'menu_items', item_id, child_rows, count(DISTINCT message_id)
FROM (SELECT item_id, count(*) AS child_rows FROM order_items GROUP BY 1)
JOIN delete_requests USING (item_id) GROUP BY 2, 3
