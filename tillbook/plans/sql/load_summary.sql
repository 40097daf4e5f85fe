SELECT (SELECT count(*) FROM store_orders) AS orders, count(*) AS order_items,
       coalesce(sum(charged), 0) AS revenue
FROM {lines}
WHERE EXISTS (FROM store_orders)
