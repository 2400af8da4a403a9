SELECT {{payment_fields}}, count(*) OVER () AS table_rows FROM silver_orders ORDER BY transaction_id LIMIT 2
