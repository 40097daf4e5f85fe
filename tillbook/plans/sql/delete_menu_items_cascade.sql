SELECT item_id, name, ingredient_id, quantity_required
FROM menu_items
ANTI JOIN (SELECT item_id FROM delete_requests EXCEPT SELECT item_id FROM order_items) USING (item_id)
LEFT JOIN item_ingredients USING (item_id)
