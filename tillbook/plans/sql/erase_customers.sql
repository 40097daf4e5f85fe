WITH named AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, customer_id, email, phone_number FROM customers
    UNION ALL SELECT 'store_orders', order_id, customer_id, NULL, NULL FROM store_orders
    UNION ALL SELECT 'signup_receipts', message_id, customer_id, email_mask, phone_mask FROM signup_receipts
    UNION ALL SELECT 'quarantined_orders', message_id, customer_id, NULL, NULL FROM quarantined_orders
), marked AS (
    SELECT *, EXISTS (FROM delete_requests r WHERE r.customer_id = named.customer_id) AS erased FROM named
)
SELECT table_name, row_id,
       if(erased, NULL, customer_id) AS customer_id,
       if(erased, NULL, email) AS email,
       if(erased, NULL, phone_number) AS phone_number,
       erased
FROM marked WHERE NOT (erased AND table_name = 'customers')
