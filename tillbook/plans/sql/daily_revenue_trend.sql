WITH calendar AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE,
                                          INTERVAL 1 DAY)
                   FROM store_orders))::DATE AS order_date
    FROM stores
), days AS (
    SELECT store_id, order_date, count(order_id) AS total_orders,
           coalesce(sum(total_amount), 0) AS revenue
    FROM calendar
    LEFT JOIN (SELECT *, order_timestamp::DATE AS order_date FROM store_orders)
         USING (store_id, order_date)
    GROUP BY store_id, order_date
)
SELECT *,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY order_date) AS running_revenue
FROM days
