WITH per_load AS (
    SELECT *, {{field_texts}} AS texts
    FROM bronze_orders
    WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, _bronze_ingested_at ORDER BY {{latest_arrival_first}}) = 1
), openings AS (
    SELECT * FROM per_load
    QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY transaction_id ORDER BY _bronze_ingested_at)
)
SELECT {{payment_fields}}, (row_number() OVER in_order)::INT AS version_no, _bronze_ingested_at AS valid_from,
       lead(_bronze_ingested_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY _bronze_ingested_at)
