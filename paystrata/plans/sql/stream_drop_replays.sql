SELECT DISTINCT {{payment_fields}} FROM bronze_orders WHERE _rescued_data IS NULL
