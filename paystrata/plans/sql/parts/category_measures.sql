sum(amount) AS total_revenue, count(*) AS total_transactions, avg(amount) AS avg_value_by_category,
min("timestamp") AS first_order_date, max("timestamp") AS last_order_date, count(DISTINCT user_id) AS unique_customers
