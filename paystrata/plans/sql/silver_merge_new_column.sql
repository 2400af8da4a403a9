WITH source AS (
    SELECT *, doc ->> 'channel' AS channel
    FROM ({{rescued_objects}})
    WHERE transaction_id IS NOT NULL
      AND (_rescued_data IS NULL OR json_keys(doc) = ['channel'] AND json_type(doc, 'channel') IN ('VARCHAR', 'NULL'))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {{latest_arrival_first}}, channel DESC) = 1
), actions AS ({{merge_actions}})
SELECT transaction_id, user_id, amount, status, channel,
       if(actions.action = 'unchanged' AND channel IS NOT NULL, 'update', actions.action) AS action
FROM source JOIN actions USING (transaction_id)
UNION ALL
SELECT transaction_id, user_id, amount, status, NULL, 'kept' FROM silver_orders ANTI JOIN source USING (transaction_id)
