-- Rows, nulls, text, amounts and the latest time of each stored table.
SELECT table_name, row_count, null_cells, coalesce(text, 0)::BIGINT AS text_length,
       amount::DECIMAL(38, 2) AS amount_sum, latest_time
FROM (SELECT 'stores', count(*), count(*) - count(opened_at),
             sum(length(address || city || phone_number)), NULL, max(opened_at)
      FROM stores
      UNION ALL
      SELECT 'customers', count(*), count(*) - count(created_at),
             sum(length(first_name || last_name || email || phone_number)), NULL, max(created_at)
      FROM customers
      UNION ALL
      SELECT 'ingredients', count(*), 0, sum(length(name || unit)), sum(stock_quantity), NULL
      FROM ingredients
      UNION ALL
      SELECT 'menu_items', count(*), count(*) - count(size),
             sum(length(concat(name, category, size))), sum(price), NULL
      FROM menu_items
      UNION ALL
      SELECT 'item_ingredients', count(*), 0, 0, sum(quantity_required), NULL
      FROM item_ingredients
      UNION ALL
      SELECT 'store_orders', count(*), count(*) - count(customer_id),
             sum(length(status)), sum(total_amount), max(order_timestamp)
      FROM store_orders
      UNION ALL
      SELECT 'order_items', count(*), 0, 0, sum(price_at_time_of_order), NULL
      FROM order_items) AS totals (table_name, row_count, null_cells, text, amount, latest_time)
