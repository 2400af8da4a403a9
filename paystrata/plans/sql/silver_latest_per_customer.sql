SELECT user_id, category, transaction_id, event_time, amount, currency, status
FROM ({{timed_silver}})
QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY event_time DESC NULLS LAST, transaction_id DESC) = 1
