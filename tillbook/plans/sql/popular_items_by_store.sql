SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY sum(quantity) DESC, item_id)::INTEGER
           AS item_rank,
       item_id, name AS menu_item, sum(quantity)::BIGINT AS units
FROM order_items JOIN store_orders USING (order_id) JOIN menu_items USING (item_id)
GROUP BY store_id, item_id, name
QUALIFY item_rank <= 3
