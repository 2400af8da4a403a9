WITH source AS (SELECT * FROM ({{deduplicated_bronze}}) WHERE transaction_id IS NOT NULL), actions AS ({{merge_actions}})
SELECT if(action = 'insert', 'insert', 'update_after') AS change_type, {{payment_fields}},
       if(action = 'update', array_to_string(differing, ','), NULL) AS changed_fields
FROM source JOIN actions USING (transaction_id)
WHERE action IN ('insert', 'update')
UNION ALL
SELECT 'update_before', {{payment_fields}}, array_to_string(differing, ',')
FROM silver_orders JOIN actions USING (transaction_id)
WHERE action = 'update'
