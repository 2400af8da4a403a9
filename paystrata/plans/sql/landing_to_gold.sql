WITH latest AS (
    SELECT *, {{rule_flags}}
    FROM ({{landed_payments}})
    WHERE NOT is_rescued
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_path DESC, {{greatest_payment_first}}) = 1
), source AS (
    SELECT * FROM (SELECT *, {{missed_flags}} FROM latest WINDOW gate AS ()) WHERE NOT id_missed AND NOT {{is_quarantined}}
)
SELECT category, {{category_measures}} FROM ({{merged_silver}}) GROUP BY category
