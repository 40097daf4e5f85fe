SELECT least(size, 10) AS lines, count(*) AS total_orders, coalesce(sum(charged), 0) AS revenue
FROM (SELECT count(order_item_id) AS size, sum(charged) AS charged
      FROM store_orders LEFT JOIN {lines} USING (order_id)
      GROUP BY order_id)
GROUP BY 1
