WITH visits AS (
    SELECT category, user_id, order_date, order_date = min(order_date) OVER (PARTITION BY category, user_id) AS is_first
    FROM ({{timed_silver}})
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT category, order_date + age::INT AS order_date, count(DISTINCT user_id) FILTER (age = 0) AS customers_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS customers_7d, count(DISTINCT user_id) AS customers_30d,
       count(DISTINCT user_id) FILTER (age = 0 AND is_first) AS new_customers
FROM (SELECT *, unnest(range(30)) AS age FROM visits)
GROUP BY 1, 2
HAVING customers_1d > 0
