SELECT sale_date,
       row_number() OVER (PARTITION BY sale_date ORDER BY units DESC, item_id)::INTEGER AS item_rank,
       item_id, name AS menu_item, units
FROM (SELECT received_at::DATE AS sale_date, item_id, sum(quantity)::BIGINT AS units
      FROM {priced_lines} WHERE quantity > 0 GROUP BY ALL)
JOIN menu_items USING (item_id)
QUALIFY item_rank <= 3
