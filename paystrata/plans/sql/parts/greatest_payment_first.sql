transaction_id DESC, user_id DESC, user_name DESC, email DESC, amount DESC, currency DESC, merchant DESC,
merchant_city DESC, merchant_country DESC, category DESC, payment_method DESC, card_last4 DESC, status DESC,
"timestamp" DESC, ip_address DESC, device DESC
