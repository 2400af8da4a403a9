WITH months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT user_id) AS active_customers, coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
        FROM ({{timed_silver}})
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM months
