WITH source AS (SELECT * FROM ({{deduplicated_bronze}}) WHERE transaction_id IS NOT NULL), actions AS ({{merge_actions}})
SELECT action, if(action = 'kept', t.category, s.category) AS category, count(*) AS transactions,
       coalesce(sum(t.amount), 0) AS amount_before,
       coalesce(sum(if(action = 'kept', t.amount, s.amount)), 0) AS amount_after
FROM actions LEFT JOIN source s USING (transaction_id) LEFT JOIN silver_orders t USING (transaction_id)
GROUP BY 1, 2
