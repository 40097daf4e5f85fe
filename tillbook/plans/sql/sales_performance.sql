SELECT category, size, sum(quantity)::BIGINT AS units, sum(charged) AS revenue,
       sum(quantity * price) AS list_revenue, sum(charged - quantity * price) AS price_variance
FROM {lines} JOIN {menu} USING (item_id)
GROUP BY category, size
