WITH nulls AS (
    SELECT 'new_customers' AS table_name, message_id,
           [if(first_name IS NULL, 'first_name', NULL),
            if(last_name IS NULL, 'last_name', NULL),
            if(email IS NULL, 'email', NULL),
            if(phone_number IS NULL, 'phone_number', NULL)] AS names
    FROM new_customers
    UNION ALL
    SELECT 'new_orders', message_id,
           [if(order_id IS NULL, 'order_id', NULL),
            if(store_id IS NULL, 'store_id', NULL),
            if(order_timestamp IS NULL, 'order_timestamp', NULL),
            if(sent_amount IS NULL, 'total_amount', NULL),
            if(status IS NULL, 'status', NULL)]
    FROM {judged_orders}
    UNION ALL
    SELECT 'new_order_items', message_id,
           [if(order_id IS NULL, 'order_id', NULL),
            if(item_id IS NULL, 'item_id', NULL),
            if(quantity IS NULL, 'quantity', NULL),
            if(price_at_time_of_order IS NULL, 'price_at_time_of_order', NULL)]
    FROM new_order_items
)
SELECT DISTINCT * FROM (SELECT table_name, unnest(names) AS column_name, message_id FROM nulls)
WHERE column_name IS NOT NULL
