SELECT *, _bronze_ingested_at::DATE AS ingest_day
FROM bronze_orders
WHERE _rescued_data IS NULL
QUALIFY row_number() OVER (PARTITION BY ingest_day, transaction_id ORDER BY {{latest_arrival_first}}) = 1
