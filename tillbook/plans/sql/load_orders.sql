SELECT message_id, 'loaded' AS outcome, order_id, customer_id, store_id, order_timestamp,
       total_amount, status
FROM {inserted_orders}
UNION ALL BY NAME
SELECT message_id, coalesce(reason, 'duplicate') AS outcome, order_id
FROM {judged_orders} ANTI JOIN {inserted_orders} USING (message_id)
