WITH numbered AS (
    SELECT _bronze_source_system,
           try_cast(regexp_extract(_bronze_source_file, 'batch_\d+_(\d{1,18})\.json$', 1) AS BIGINT) AS n,
           max(_bronze_source_file) AS file
    FROM bronze_orders
    GROUP BY ALL
), followed AS (
    SELECT *, lead(n) OVER (PARTITION BY _bronze_source_system ORDER BY n) AS next_n FROM numbered WHERE n IS NOT NULL
)
SELECT _bronze_source_system, n + 1 AS first_missing, next_n - 1 AS last_missing, next_n - n - 1 AS missing_files,
       file AS previous_file
FROM followed
WHERE next_n > n + 1
