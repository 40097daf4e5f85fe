WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS orders
    FROM (SELECT DISTINCT order_id, item_id FROM order_items)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.orders, b.orders
