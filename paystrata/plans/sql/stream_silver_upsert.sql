SELECT {{payment_fields}}, _bronze_ingested_at, _bronze_source_file
FROM (SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM bronze_orders)
WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}) = 1
