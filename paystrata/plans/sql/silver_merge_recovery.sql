WITH source AS (SELECT * FROM ({{deduplicated_bronze}}) WHERE transaction_id IS NOT NULL)
SELECT unnest(['before', 'stopped']) AS stage, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
       count(*) FILTER (status = 'pending') AS pending_rows, sum(amount) AS total_amount
FROM silver_orders
UNION ALL
SELECT unnest(['retried', 'repeated']), count(*), count(DISTINCT transaction_id), count(*) FILTER (status = 'pending'), sum(amount)
FROM ({{merged_silver}})
