SELECT transaction_id, lag(transaction_id) OVER purchase AS previous_id, user_id, amount, event_time,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER purchase) AS gap_micros
FROM ({{timed_silver}})
WHERE event_time IS NOT NULL AND amount > 0 AND user_id IS NOT NULL AND merchant IS NOT NULL AND currency IS NOT NULL
WINDOW purchase AS (PARTITION BY user_id, merchant, currency, amount ORDER BY event_time, transaction_id)
QUALIFY gap_micros <= 120000000
