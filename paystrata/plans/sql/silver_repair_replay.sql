WITH latest AS (
    SELECT *, {{rule_flags}} FROM (SELECT *, {{field_texts}} AS texts FROM ({{repaired_bronze}}))
    WHERE outcome = 'repaired' AND transaction_id IS NOT NULL AND len(list_filter(
        json_keys(doc),
        lambda k: list_contains({{field_names}}, lower(k))
            AND texts[list_position({{field_names}}, lower(k))] IS NULL AND json_type(doc, '/' || k) != 'NULL'
    )) = 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}) = 1
), source AS (
    SELECT * FROM (SELECT *, {{missed_flags}} FROM latest WINDOW gate AS ()) WHERE NOT {{is_quarantined}}
), stored AS (
    SELECT transaction_id, _bronze_ingested_at AS stored_at, _bronze_source_file AS stored_file FROM silver_orders
)
SELECT {{payment_fields}}, if(stored_at IS NULL, 'insert', 'update') AS action
FROM source LEFT JOIN stored USING (transaction_id)
WHERE stored_at IS NULL OR (_bronze_ingested_at, _bronze_source_file) > (stored_at, stored_file)
