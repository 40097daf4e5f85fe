WITH sold AS (
    SELECT item_id, price, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(charged), 0) AS charged
    FROM menu_items LEFT JOIN {lines} USING (item_id)
    GROUP BY item_id, price
), repriced AS (
    SELECT 'cut' AS scenario, round(price * 0.95, 2) AS new_price, * FROM sold
    UNION ALL
    SELECT 'rise', round(price * 1.10, 2), * FROM sold
)
SELECT scenario, item_id, new_price::DECIMAL(38, 2) AS new_price, units,
       (units * new_price)::DECIMAL(38, 2) AS scenario_revenue,
       units * new_price - charged AS revenue_change
FROM repriced
