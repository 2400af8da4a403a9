WITH gated AS (
    SELECT *, {{missed_flags}}
    FROM (SELECT _bronze_ingested_at::DATE AS ingest_day, {{rule_flags}} FROM bronze_orders)
    WINDOW gate AS (PARTITION BY ingest_day)
)
SELECT ingest_day, count(*) AS row_count,
       CASE WHEN id_missed THEN 'halted' WHEN positive_missed OR range_missed THEN 'quarantined' ELSE 'passed' END AS outcome,
       if(id_missed, 'order_id_not_null', nullif(concat_ws(',',
           if(positive_missed, 'order_amount_positive', NULL), if(range_missed, 'valid_order_date', NULL)
       ), '')) AS missed_rules,
       count(*) FILTER (NOT id_missed AND {{is_quarantined}}) AS quarantined_rows,
       count(*) FILTER (NOT id_missed AND NOT {{is_quarantined}}) AS promoted_rows
FROM gated
GROUP BY ingest_day, id_missed, positive_missed, range_missed
