SELECT ingredient_id, name, unit, coalesce(sum(quantity * quantity_required), 0) AS quantity_used,
       stock_quantity
FROM ingredients LEFT JOIN {recipes} USING (ingredient_id) LEFT JOIN order_items USING (item_id)
GROUP BY ALL
