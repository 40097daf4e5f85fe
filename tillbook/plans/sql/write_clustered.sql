WITH lookups (table_name, column_name, key_value, matching_rows) AS (
    SELECT 'order_items', 'order_id', order_id,
           (SELECT count(*) FROM order_items WHERE order_id = asked.order_id)
    FROM delete_requests AS asked
    UNION
    SELECT 'order_items', 'item_id', item_id,
           (SELECT count(*) FROM order_items WHERE item_id = asked.item_id)
    FROM delete_requests AS asked
    UNION
    SELECT 'store_orders', 'customer_id', customer_id,
           (SELECT count(*) FROM store_orders WHERE customer_id = asked.customer_id)
    FROM delete_requests AS asked
    UNION
    SELECT 'store_orders', 'store_id', store_id,
           (SELECT count(*) FROM store_orders WHERE store_id = asked.store_id)
    FROM delete_requests AS asked
    UNION
    SELECT 'item_ingredients', 'ingredient_id', ingredient_id,
           (SELECT count(*) FROM item_ingredients WHERE ingredient_id = asked.ingredient_id)
    FROM delete_requests AS asked
)
SELECT * FROM lookups WHERE key_value IS NOT NULL
