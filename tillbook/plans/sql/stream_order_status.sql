SELECT order_id, status, changed_at, message_id,
       min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at
FROM {status_updates}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, message_id DESC) = 1
