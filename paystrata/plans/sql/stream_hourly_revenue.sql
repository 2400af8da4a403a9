SELECT date_trunc('hour', event_time) AS hour_start, category, currency, count(*) AS transactions,
       count(*) FILTER (status = 'declined') AS declined, sum(amount) AS revenue, max(amount) AS max_amount
FROM ({{timed_silver}})
WHERE event_time IS NOT NULL
GROUP BY ALL
