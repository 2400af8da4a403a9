[transaction_id, user_id::VARCHAR, user_name, email, (amount + 0)::VARCHAR, currency, merchant, merchant_city,
 merchant_country, category, payment_method, card_last4, status, "timestamp", ip_address, device]
