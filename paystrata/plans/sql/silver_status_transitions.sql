WITH per_load AS (
    SELECT transaction_id, status, _bronze_ingested_at AS seen_at
    FROM bronze_orders
    WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, seen_at ORDER BY _bronze_source_file DESC, status DESC) = 1
), entered AS (
    SELECT * FROM per_load
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY transaction_id ORDER BY seen_at)
), moves AS (
    SELECT transaction_id, lag(status) OVER in_order AS from_status, status AS to_status,
           (epoch_us(seen_at) - epoch_us(lag(seen_at) OVER in_order)) // 1000000 AS wait
    FROM entered
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY seen_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT transaction_id) AS transactions,
       avg(wait) AS avg_wait_seconds,
       coalesce(from_status IN ('approved', 'declined') AND to_status = 'pending', false) AS reopens
FROM moves
WHERE wait IS NOT NULL
GROUP BY from_status, to_status
