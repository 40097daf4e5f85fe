WITH replay AS (
    SELECT ingredient_id, order_id, order_timestamp,
           sum(sum(quantity * quantity_required)) OVER in_time AS used,
           row_number() OVER in_time AS place
    FROM order_items JOIN store_orders USING (order_id) JOIN {recipes} USING (item_id)
    GROUP BY ingredient_id, order_id, order_timestamp
    WINDOW in_time AS (PARTITION BY ingredient_id ORDER BY order_timestamp, order_id)
)
SELECT ingredient_id, count(order_id) AS orders_using,
       coalesce(min(place - 1) FILTER (used > stock_quantity), count(order_id)) AS orders_served,
       arg_min(order_id, place) FILTER (used > stock_quantity) AS runout_order_id,
       min(order_timestamp) FILTER (used > stock_quantity) AS runout_at
FROM ingredients LEFT JOIN replay USING (ingredient_id)
GROUP BY ingredient_id
