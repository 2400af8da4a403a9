SELECT user_id, sum(amount) AS total_revenue, count(*) AS total_transactions, avg(amount) AS avg_order_value,
       count(DISTINCT category) AS categories, min(event_time) AS first_order_at, max(event_time) AS last_order_at,
       (max(order_date) - min(order_date))::INT AS tenure_days, (DATE '2025-07-01' - max(order_date))::INT AS recency_days
FROM ({{timed_silver}})
WHERE user_id IS NOT NULL
GROUP BY user_id
