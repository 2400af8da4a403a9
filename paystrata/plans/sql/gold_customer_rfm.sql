WITH customers AS (
    SELECT user_id, (DATE '2025-07-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
           sum(amount::VARCHAR::DECIMAL(16, 2) * 100)::BIGINT AS spend_cents
    FROM ({{timed_silver}})
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount > 0 AND amount <= 99999
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
