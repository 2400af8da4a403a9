WITH source AS ({{promoted_bronze}}), actions AS ({{merge_actions}})
SELECT source.*, action FROM source JOIN actions USING (transaction_id) WHERE action IN ('insert', 'update')
UNION ALL
SELECT {{payment_fields}}, _bronze_ingested_at, _bronze_source_file, action
FROM silver_orders JOIN actions USING (transaction_id)
WHERE action IN ('unchanged', 'kept')
