SELECT ingredient_id, coalesce(sum(quantity * quantity_required), 0) AS quantity_used,
       stock_quantity - quantity_used AS stock_left, stock_left < 0 AS is_short
FROM ingredients
LEFT JOIN {recipes} USING (ingredient_id)
LEFT JOIN (SELECT * FROM {priced_lines} WHERE quantity > 0) USING (item_id)
GROUP BY ingredient_id, stock_quantity
