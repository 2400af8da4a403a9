transaction_id IS NOT NULL AS has_id,
coalesce(amount > 0, false) AS is_positive,
coalesce(amount BETWEEN 0 AND 99999, false) AS is_in_range
