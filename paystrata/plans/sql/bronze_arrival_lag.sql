SELECT ingest_day, count(*) AS row_count, count(*) - count(lag) AS untimed_rows,
       count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 86400) AS late_rows,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(lag) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM (
    SELECT _bronze_ingested_at::DATE AS ingest_day,
           floor((epoch_us(_bronze_ingested_at) - epoch_us({{event_time}})) * 0.000001)::BIGINT AS lag
    FROM bronze_orders
)
GROUP BY ingest_day
