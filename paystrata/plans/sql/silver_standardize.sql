SELECT transaction_id,
       nullif(trim(user_name, ' '), '') AS user_name,
       lower(nullif(trim(email, ' '), '')) AS email,
       upper(nullif(trim(currency, ' '), '')) AS currency,
       nullif(trim(merchant, ' '), '') AS merchant,
       upper(nullif(trim(merchant_country, ' '), '')) AS merchant_country,
       lower(nullif(trim(category, ' '), '')) AS category,
       lower(nullif(trim(payment_method, ' '), '')) AS payment_method,
       lower(nullif(trim(status, ' '), '')) AS status,
       lower(nullif(trim(device, ' '), '')) AS device,
       event_time, order_date
FROM ({{timed_silver}})
