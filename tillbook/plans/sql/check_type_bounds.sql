WITH texts (table_name, column_name, message_id, excess) AS (
    SELECT 'new_customers', 'first_name', message_id, length(first_name) - 100 FROM new_customers
    UNION SELECT 'new_customers', 'last_name', message_id, length(last_name) - 100 FROM new_customers
    UNION SELECT 'new_customers', 'email', message_id, length(email) - 255 FROM new_customers
    UNION SELECT 'new_customers', 'phone_number', message_id, length(phone_number) - 20 FROM new_customers
    UNION SELECT 'new_orders', 'status', message_id, length(status) - 50 FROM new_orders
), amounts (table_name, column_name, message_id, amount) AS (
    SELECT 'new_orders', 'total_amount', message_id, total_amount FROM new_orders
    UNION
    SELECT 'new_order_items', 'price_at_time_of_order', message_id, price_at_time_of_order
    FROM new_order_items
)
SELECT table_name, column_name, message_id, 'too_long' AS problem FROM texts WHERE excess > 0
UNION ALL
SELECT table_name, column_name, message_id, if(isfinite(amount), 'overflow', 'not_finite')
FROM amounts
WHERE NOT isfinite(amount) OR abs(amount) >= '99999999.995'::DOUBLE
