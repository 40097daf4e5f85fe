WITH marked AS (
    SELECT *, status IS DISTINCT FROM
              lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, message_id) AS begins
    FROM {status_updates}
), numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY order_id ORDER BY changed_at, message_id)
                  ::INTEGER AS period_number
    FROM marked
)
SELECT order_id, period_number, status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY period_number) AS valid_to,
       count(*) AS messages
FROM numbered
GROUP BY order_id, period_number, status
