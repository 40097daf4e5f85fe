WITH allowed AS (
    SELECT * FROM delete_requests
    ANTI JOIN store_orders USING (store_id)
    ANTI JOIN item_ingredients USING (ingredient_id)
    ANTI JOIN order_items USING (item_id)
), counts (table_name, rows_before, rows_deleted, rows_changed) AS (
    SELECT 'stores', count(*), count(*) FILTER (store_id IN (SELECT store_id FROM allowed)), 0
    FROM stores
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (customer_id IN (SELECT customer_id FROM allowed)), 0
    FROM customers
    UNION ALL
    SELECT 'ingredients', count(*),
           count(*) FILTER (ingredient_id IN (SELECT ingredient_id FROM allowed)), 0
    FROM ingredients
    UNION ALL
    SELECT 'menu_items', count(*), count(*) FILTER (item_id IN (SELECT item_id FROM allowed)), 0
    FROM menu_items
    UNION ALL
    SELECT 'item_ingredients', count(*), count(*) FILTER (item_id IN (SELECT item_id FROM allowed)), 0
    FROM item_ingredients
    UNION ALL
    SELECT 'store_orders', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM allowed)),
           (SELECT count(*) FROM store_orders
            ANTI JOIN allowed AS deleted USING (order_id) SEMI JOIN allowed USING (customer_id))
    FROM store_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM allowed)), 0
    FROM order_items
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
