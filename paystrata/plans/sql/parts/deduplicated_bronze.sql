SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM bronze_orders
WHERE _rescued_data IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}) = 1
