-- Each update that sets a status, once.
SELECT DISTINCT order_id, changed_at, message_id, status
FROM order_updates
WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND length(status) <= 50
