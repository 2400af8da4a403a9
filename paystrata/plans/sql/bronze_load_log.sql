SELECT _bronze_source_system, _bronze_ingested_at, _bronze_batch_id, if(_bronze_batch_id IS NULL, 'stream', 'batch') AS route,
       count(*) AS row_count, count(DISTINCT _bronze_source_file) AS file_count, count(_rescued_data) AS rescued_rows,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT transaction_id) FILTER (_bronze_ingested_at = first_seen) AS new_transactions
FROM (SELECT *, min(_bronze_ingested_at) OVER (PARTITION BY transaction_id) AS first_seen FROM bronze_orders)
GROUP BY ALL
