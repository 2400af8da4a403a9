SELECT b._bronze_ingested_at::DATE AS ingest_day,
       CASE WHEN b._rescued_data IS NOT NULL THEN 'rescued'
            WHEN b.transaction_id IS NULL THEN 'no_key'
            WHEN s.transaction_id IS NULL THEN 'missing'
            WHEN b.texts IS NOT DISTINCT FROM s.texts THEN 'current'
            WHEN b._bronze_ingested_at <= s._bronze_ingested_at THEN 'outdated'
            ELSE 'ahead' END AS fate,
       count(*) AS row_count, count(DISTINCT b.transaction_id) AS transactions, sum(b.amount) AS total_amount
FROM (SELECT *, {{field_texts}} AS texts FROM bronze_orders) b
LEFT JOIN (SELECT *, {{field_texts}} AS texts FROM silver_orders) s ON b.transaction_id = s.transaction_id
GROUP BY ALL
