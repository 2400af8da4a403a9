SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM bronze_orders) AS total_rows
FROM (
    SELECT unnest(['transaction_id', 'user_id', 'merchant']) AS column_name,
           unnest([transaction_id, user_id::VARCHAR, merchant]) AS key_value
    FROM bronze_orders
)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_orders)
