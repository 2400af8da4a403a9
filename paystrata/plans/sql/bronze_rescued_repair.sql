SELECT transaction_id, user_id, amount, category, status, outcome, _bronze_ingested_at, _bronze_source_file
FROM ({{repaired_bronze}})
