WITH taken AS (
    SELECT *, _bronze_ingested_at::DATE IN ('2025-07-10', '2025-07-11') AS is_withdrawn
    FROM bronze_orders WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
), withdrawn AS (
    SELECT transaction_id, _bronze_ingested_at AS withdrawn_load FROM taken
    QUALIFY is_withdrawn AND row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}) = 1
), restored AS (
    SELECT * FROM taken WHERE NOT is_withdrawn
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}) = 1
)
SELECT {{payment_fields}}, _bronze_ingested_at, _bronze_source_file, withdrawn_load,
       if(_bronze_ingested_at IS NULL, 'deleted', 'restored') AS action
FROM withdrawn LEFT JOIN restored USING (transaction_id)
