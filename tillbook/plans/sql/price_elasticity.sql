WITH points AS (
    SELECT item_id, ln(sum(quantity)) AS y,
           ((200 * sum(charged))::HUGEINT + sum(quantity)) // (2 * sum(quantity)) / 100 AS price
    FROM {lines} JOIN store_orders USING (order_id)
    WHERE quantity > 0 AND price_at_time_of_order > 0
    GROUP BY item_id, date_trunc('week', order_timestamp)
), fits AS (
    SELECT item_id, count(*)::INTEGER AS weeks, weeks >= 3 AND count(DISTINCT price) > 1 AS fitted,
           regr_slope(y, ln(price)) AS slope, regr_intercept(y, ln(price)) AS level
    FROM points GROUP BY item_id
)
SELECT item_id, weeks,
       if(fitted, if(abs(slope) < 1e-9, 0, slope), NULL) AS elasticity,
       if(fitted, if(abs(level) < 1e-9, 0, level), NULL) AS intercept
FROM fits
