WITH events AS (
    SELECT transaction_id, status, _bronze_ingested_at AS seen_at
    FROM bronze_orders
    WHERE transaction_id IS NOT NULL AND _rescued_data IS NULL
)
SELECT p.transaction_id, pending_at, seen_at AS settled_at, coalesce(status, 'open') AS outcome,
       (epoch_us(seen_at) - epoch_us(pending_at)) // 1000000 AS wait_seconds
FROM (SELECT transaction_id, min(seen_at) AS pending_at FROM events WHERE status = 'pending' GROUP BY ALL) p
LEFT JOIN events e ON p.transaction_id = e.transaction_id AND status IN ('approved', 'declined') AND seen_at >= pending_at
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY seen_at, status DESC) = 1
