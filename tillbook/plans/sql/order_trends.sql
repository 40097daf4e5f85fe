SELECT *, revenue - lag(revenue) OVER (ORDER BY period) AS revenue_change
FROM (SELECT date_trunc('month', order_timestamp)::DATE AS period,
             count(*) AS total_orders, sum(total_amount) AS revenue
      FROM store_orders GROUP BY ALL)
