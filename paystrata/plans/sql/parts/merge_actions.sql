SELECT coalesce(s.transaction_id, t.transaction_id) AS transaction_id,
       CASE WHEN t.transaction_id IS NULL THEN 'insert'
            WHEN s.transaction_id IS NULL THEN 'kept'
            WHEN s.texts IS DISTINCT FROM t.texts THEN 'update'
            ELSE 'unchanged' END AS action,
       list_filter({{field_names}}, lambda name, i: s.texts[i] IS DISTINCT FROM t.texts[i]) AS differing
FROM (SELECT transaction_id, {{field_texts}} AS texts FROM source) s
FULL JOIN (SELECT transaction_id, {{field_texts}} AS texts FROM silver_orders) t ON s.transaction_id = t.transaction_id
