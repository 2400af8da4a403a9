['transaction_id', 'user_id', 'user_name', 'email', 'amount', 'currency', 'merchant', 'merchant_city',
 'merchant_country', 'category', 'payment_method', 'card_last4', 'status', 'timestamp', 'ip_address', 'device']
