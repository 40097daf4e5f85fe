WITH dated AS (
    SELECT *, date_trunc('month', min(order_timestamp) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM store_orders WHERE customer_id IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_timestamp::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
