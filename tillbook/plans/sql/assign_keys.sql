WITH keyed AS (
    SELECT message_id, order_id AS sent_order_id,
           (SELECT coalesce(max(order_id), 0) FROM store_orders)
               + row_number() OVER (ORDER BY message_id) AS assigned_order_id
    FROM (SELECT DISTINCT message_id, order_id FROM new_orders)
)
SELECT 'new_orders' AS table_name, * FROM keyed
UNION
SELECT 'new_order_items', message_id, order_id,
       (SELECT min(assigned_order_id) FROM keyed WHERE sent_order_id = order_id)
FROM new_order_items
