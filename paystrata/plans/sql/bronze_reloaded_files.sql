SELECT _bronze_source_file, count(DISTINCT _bronze_ingested_at) AS loads,
       min(_bronze_ingested_at) AS first_loaded_at, max(_bronze_ingested_at) AS last_loaded_at,
       count(*) AS row_count, count(*) FILTER (again) AS surplus_rows, coalesce(sum(amount) FILTER (again), 0) AS surplus_amount,
       count(_bronze_batch_id) BETWEEN 1 AND count(*) - 1 AS both_routes
FROM (
    SELECT *, _bronze_ingested_at > min(_bronze_ingested_at) OVER (PARTITION BY _bronze_source_file) AS again
    FROM bronze_orders
)
GROUP BY _bronze_source_file
HAVING loads > 1
