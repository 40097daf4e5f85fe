SELECT *, rank() OVER best_first AS spend_rank,
       (1 + 10 * (rank() OVER best_first - 1) // count(*) OVER ())::INTEGER AS decile,
       sum(total_spent) OVER best_first AS cumulative_spent
FROM (SELECT customer_id, count(*) AS total_orders, max(order_timestamp) AS last_order_at,
             sum(total_amount) AS total_spent
      FROM store_orders JOIN customers USING (customer_id)
      GROUP BY customer_id)
WINDOW best_first AS (ORDER BY total_spent DESC)
