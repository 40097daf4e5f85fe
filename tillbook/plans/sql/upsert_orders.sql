WITH winners AS (
    SELECT order_id, customer_id, store_id, order_timestamp, total_amount, status
    FROM {judged_orders}
    WHERE reason IS NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY order_id)
)
SELECT *, if(order_id IN (SELECT order_id FROM store_orders), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM store_orders ANTI JOIN winners USING (order_id)
