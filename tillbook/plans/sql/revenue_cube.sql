SELECT grouping(store_id, order_month, category)::INTEGER AS level, store_id, order_month, category,
       sum(quantity)::BIGINT AS units, sum(charged) AS revenue,
       count(DISTINCT order_id) AS total_orders
FROM {lines}
JOIN menu_items USING (item_id)
JOIN (SELECT *, date_trunc('month', order_timestamp)::DATE AS order_month FROM store_orders)
     USING (order_id)
GROUP BY CUBE (store_id, order_month, category)
HAVING count(*) > 0
