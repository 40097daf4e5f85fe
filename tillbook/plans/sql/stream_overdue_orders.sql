SELECT order_id, placed_at, closed_at
FROM (SELECT order_id, min(order_timestamp) AS placed_at FROM new_orders GROUP BY 1)
LEFT JOIN (SELECT order_id, min(changed_at) AS closed_at FROM order_updates
           WHERE status IN ('Completed', 'Cancelled') GROUP BY 1) USING (order_id)
WHERE order_id IS NOT NULL
  AND placed_at + INTERVAL 60 MINUTE
      < coalesce(closed_at, greatest((SELECT max(received_at) FROM new_orders),
                                     (SELECT max(received_at) FROM order_updates)))
