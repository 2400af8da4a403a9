WITH sent AS (
    SELECT *, list_transform(
        ['transaction_id', 'user_id', 'amount', 'category', 'status'],
        lambda name: json_extract(doc, '/' || list_filter(json_keys(doc), lambda k: lower(k) = name)[1])
    ) AS v
    FROM ({{rescued_objects}})
    WHERE _rescued_data IS NOT NULL
), found AS (
    SELECT *,
           if(json_type(v[1]) = 'VARCHAR', v[1] ->> '$', NULL) AS new_id,
           if(regexp_full_match(v[2] ->> '$', ' *-?\d+ *'), try_cast(trim(v[2] ->> '$') AS BIGINT), NULL) AS new_user,
           if(regexp_full_match(v[3] ->> '$', ' *-?\d+(\.\d+)? *'), try_cast(trim(v[3] ->> '$') AS DOUBLE), NULL) AS new_amount,
           if(json_type(v[4]) = 'VARCHAR', v[4] ->> '$', NULL) AS new_category,
           if(json_type(v[5]) = 'VARCHAR', v[5] ->> '$', NULL) AS new_status
    FROM sent
)
SELECT * REPLACE (
           coalesce(f.transaction_id, new_id) AS transaction_id, coalesce(f.user_id, new_user) AS user_id,
           coalesce(f.amount, new_amount) AS amount, coalesce(f.category, new_category) AS category,
           coalesce(f.status, new_status) AS status
       ),
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN f.transaction_id IS NULL AND new_id IS NOT NULL OR f.user_id IS NULL AND new_user IS NOT NULL
              OR f.amount IS NULL AND new_amount IS NOT NULL OR f.category IS NULL AND new_category IS NOT NULL
              OR f.status IS NULL AND new_status IS NOT NULL THEN 'repaired'
            ELSE 'unchanged' END AS outcome
FROM found f
