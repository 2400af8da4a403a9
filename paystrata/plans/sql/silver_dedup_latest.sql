SELECT {{payment_fields}}, _bronze_ingested_at, _bronze_source_file, copies FROM ({{deduplicated_bronze}})
