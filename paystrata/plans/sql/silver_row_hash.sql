-- DuckDB writes amounts as Spark does from 0.001 up to ten million.
SELECT transaction_id, _bronze_ingested_at, sha256(concat_ws('||', {{payment_fields}})) AS _silver_hash
FROM bronze_orders
WHERE _rescued_data IS NULL
