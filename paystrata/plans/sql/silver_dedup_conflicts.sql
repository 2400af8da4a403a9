WITH newest AS (
    SELECT transaction_id, _bronze_ingested_at, {{field_texts}} AS texts
    FROM bronze_orders
    WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
    QUALIFY _bronze_ingested_at = max(_bronze_ingested_at) OVER (PARTITION BY transaction_id)
), tied AS (
    SELECT transaction_id, _bronze_ingested_at, count(*) AS tied_rows, list(DISTINCT texts) AS forms FROM newest GROUP BY ALL
)
SELECT transaction_id, _bronze_ingested_at, tied_rows, len(forms) AS versions,
       array_to_string(list_filter(
           {{field_names}},
           lambda name, i: list_bool_or(list_transform(forms, lambda form: form[i] IS DISTINCT FROM forms[1][i]))
       ), ',') AS differing_fields
FROM tied
WHERE len(forms) > 1
