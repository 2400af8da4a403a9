_bronze_ingested_at DESC, _bronze_source_file DESC, {{greatest_payment_first}}
