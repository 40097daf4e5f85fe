WITH weeks AS (
    SELECT store_id, date_trunc('week', order_timestamp)::DATE AS week_start, ingredient_id,
           sum(quantity * quantity_required) AS quantity_used
    FROM order_items JOIN store_orders USING (order_id) JOIN {recipes} USING (item_id)
    GROUP BY ALL
)
SELECT weeks.*, weeks.quantity_used - coalesce(earlier.quantity_used, 0) AS usage_change
FROM weeks
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) AS earlier
     USING (store_id, week_start, ingredient_id)
