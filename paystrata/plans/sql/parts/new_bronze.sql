SELECT * EXCLUDE (_rescued_data)
FROM bronze_orders
WHERE _rescued_data IS NULL
  AND _bronze_ingested_at > (SELECT coalesce(max(_bronze_ingested_at), '-infinity') FROM silver_orders)
