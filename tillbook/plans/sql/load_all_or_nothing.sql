WITH counts (table_name, offered_rows, bad_rows, stored_rows) AS (
    SELECT 'store_orders', count(*),
           count(*) FILTER (reason IS NOT NULL OR sent > 1
                            OR order_id IN (SELECT order_id FROM store_orders)),
           (SELECT count(*) FROM store_orders)
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS sent FROM {judged_orders})
    UNION ALL
    SELECT 'order_items', count(*),
           count(*) FILTER ((quantity > 0 AND price IS NOT NULL
                             AND item_id IN (SELECT item_id FROM menu_items)
                             AND order_id IN (SELECT order_id FROM store_orders
                                              UNION SELECT order_id FROM new_orders)) IS NOT TRUE),
           (SELECT count(*) FROM order_items)
    FROM {priced_lines}
)
SELECT table_name, offered_rows, bad_rows,
       stored_rows + if(sum(bad_rows) OVER () = 0, offered_rows, 0) AS rows_after
FROM counts
