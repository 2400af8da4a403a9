SELECT file_path, line_no, landed_at, raw_line,
       doc ->> 'transaction_id' AS transaction_id,
       CASE WHEN json_type(doc, 'user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
       doc ->> 'user_name' AS user_name,
       doc ->> 'email' AS email,
       CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(doc ->> 'amount' AS DOUBLE) END AS amount,
       doc ->> 'currency' AS currency,
       doc ->> 'merchant' AS merchant,
       doc ->> 'merchant_city' AS merchant_city,
       doc ->> 'merchant_country' AS merchant_country,
       doc ->> 'category' AS category,
       doc ->> 'payment_method' AS payment_method,
       doc ->> 'card_last4' AS card_last4,
       doc ->> 'status' AS status,
       doc ->> 'timestamp' AS "timestamp",
       doc ->> 'ip_address' AS ip_address,
       doc ->> 'device' AS device,
       doc IS NULL
           OR user_id IS NULL AND (doc ->> 'user_id') IS NOT NULL
           OR amount IS NULL AND (doc ->> 'amount') IS NOT NULL AS is_corrupt,
       is_corrupt OR NOT list_has_all({{field_names}}, json_keys(doc)) AS is_rescued
FROM ({{landed_objects}})
