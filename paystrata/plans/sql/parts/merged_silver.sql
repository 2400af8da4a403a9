SELECT {{payment_fields}} FROM source
UNION ALL
SELECT {{payment_fields}} FROM silver_orders ANTI JOIN source USING (transaction_id)
