SELECT store_id, count(*) AS total_orders,
       count(*) FILTER (charged IS NULL) AS orders_without_lines,
       count(*) FILTER (charged <> total_amount) AS mismatched_orders,
       count(*) FILTER (charged <> 0 AND total_amount = 0) AS placeholder_orders,
       sum(total_amount) AS stored_revenue, coalesce(sum(charged), 0) AS charged_revenue,
       coalesce(sum(listed), 0) AS list_revenue
FROM store_orders
LEFT JOIN (SELECT order_id, sum(charged) AS charged, sum(quantity * price) AS listed
           FROM {lines} LEFT JOIN {menu} USING (item_id)
           GROUP BY order_id) USING (order_id)
GROUP BY store_id
