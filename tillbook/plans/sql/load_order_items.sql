WITH all_orders AS (
    SELECT order_id, total_amount AS earlier FROM store_orders
    UNION ALL SELECT order_id, total_amount FROM {inserted_orders}
), all_lines AS (
    SELECT order_id, quantity * price AS charged,
           (SELECT coalesce(max(order_item_id), 0) FROM order_items)
               + row_number() OVER (ORDER BY message_id) AS new_id
    FROM {priced_lines} SEMI JOIN all_orders USING (order_id) SEMI JOIN menu_items USING (item_id)
    WHERE quantity > 0 AND price IS NOT NULL
    UNION ALL SELECT order_id, charged, NULL FROM {lines}
)
SELECT order_id, count(new_id) AS lines_added, min(new_id) AS first_line_id, max(new_id) AS last_line_id,
       coalesce(try_cast(sum(charged) AS DECIMAL(10, 2)), earlier) AS total_amount,
       abs(sum(charged)) > 99999999.99 AS overflowed
FROM all_lines JOIN all_orders USING (order_id)
GROUP BY order_id, earlier
HAVING lines_added > 0
