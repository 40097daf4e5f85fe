-- The stored order lines, with what each was charged at.
SELECT *, quantity * price_at_time_of_order::DECIMAL(20, 2) AS charged FROM order_items
