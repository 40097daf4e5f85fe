-- The recipes, with amounts wide enough to be multiplied by any quantity.
SELECT * REPLACE (quantity_required::DECIMAL(20, 2) AS quantity_required) FROM item_ingredients
