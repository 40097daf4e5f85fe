WITH baskets AS (
    SELECT order_id, string_agg(item_id || 'x' || units, ',' ORDER BY item_id) AS basket
    FROM (SELECT order_id, item_id, sum(quantity) AS units FROM order_items GROUP BY ALL)
    GROUP BY order_id
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id,
       epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER alike) AS gap_microseconds,
       total_amount
FROM store_orders JOIN baskets USING (order_id)
WHERE customer_id IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, store_id, basket ORDER BY order_timestamp, order_id)
QUALIFY gap_microseconds <= 120000000
