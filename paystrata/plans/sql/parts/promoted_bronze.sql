SELECT {{payment_fields}}, _bronze_ingested_at, _bronze_source_file
FROM ({{gated_bronze}})
WHERE NOT id_missed AND NOT {{is_quarantined}}
