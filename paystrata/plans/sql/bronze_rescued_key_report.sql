WITH keyed AS (
    SELECT _bronze_ingested_at::DATE AS ingest_day, unnest(coalesce(list_distinct(json_keys(doc)), [NULL])) AS rescued_key
    FROM ({{rescued_objects}})
    WHERE _rescued_data IS NOT NULL
), days AS (
    SELECT _bronze_ingested_at::DATE AS ingest_day, count(*) AS day_rows FROM bronze_orders GROUP BY ALL
)
SELECT ingest_day, rescued_key,
       CASE WHEN rescued_key IS NULL THEN 'unreadable'
            WHEN list_contains({{field_names}}, rescued_key) THEN 'mistyped'
            WHEN list_contains({{field_names}}, lower(rescued_key)) THEN 'wrong_case'
            ELSE 'unknown' END AS reason,
       count(*) AS row_count, count(*) / day_rows AS share_of_day
FROM keyed JOIN days USING (ingest_day)
GROUP BY ingest_day, rescued_key, day_rows
