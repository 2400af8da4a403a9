WITH runs (run_no, until) AS (VALUES (1, TIMESTAMP '2025-07-16'), (2, TIMESTAMP 'infinity')),
latest AS (
    SELECT *, {{rule_flags}} FROM bronze_orders JOIN runs ON _bronze_ingested_at < until
    WHERE _rescued_data IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, transaction_id ORDER BY {{latest_arrival_first}}) = 1
), written AS (
    SELECT run_no AS written_in, {{payment_fields}}
    FROM (SELECT *, {{missed_flags}} FROM latest WINDOW gate AS (PARTITION BY run_no))
    WHERE NOT id_missed AND NOT {{is_quarantined}}
    UNION ALL
    SELECT 0, {{payment_fields}} FROM silver_orders
), silver AS (
    SELECT * FROM runs JOIN written ON written_in <= run_no
    QUALIFY row_number() OVER (PARTITION BY run_no, transaction_id ORDER BY written_in DESC) = 1
)
SELECT run_no, category, count(*) AS total_transactions, sum(amount) AS total_revenue,
       count(DISTINCT user_id) AS unique_customers, count(*) AS silver_rows
FROM silver GROUP BY run_no, category
