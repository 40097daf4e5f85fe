WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, item_id FROM order_items),
everything AS (SELECT count(DISTINCT order_id) AS orders FROM baskets),
held (items, order_id) AS (
    SELECT DISTINCT []::BIGINT[], order_id FROM baskets
    UNION ALL
    SELECT list_append(items, item_id), order_id
    FROM held JOIN baskets USING (order_id)
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id)
            >= (SELECT greatest(5, orders / 200) FROM everything)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
       count(*) AS total_orders, count(*) / (FROM everything) AS support
FROM held
WHERE len(items) > 0
GROUP BY items
