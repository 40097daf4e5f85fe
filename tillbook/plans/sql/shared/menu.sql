-- The menu, with prices wide enough to be multiplied by any quantity.
SELECT * REPLACE (price::DECIMAL(20, 2) AS price) FROM menu_items
