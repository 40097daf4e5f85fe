WITH sold AS (SELECT item_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY ALL)
SELECT item_id, name AS menu_item, units AS total_quantity_sold
FROM sold JOIN menu_items USING (item_id)
ORDER BY units DESC, item_id
LIMIT 1
