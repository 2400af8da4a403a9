WITH days AS (
    SELECT _bronze_source_system, _bronze_ingested_at::DATE AS ingest_day, count(*) AS n FROM bronze_orders GROUP BY ALL
), calendar AS (
    SELECT _bronze_source_system, unnest(generate_series(min(ingest_day), max(ingest_day), INTERVAL 1 DAY))::DATE AS ingest_day
    FROM days
    GROUP BY _bronze_source_system
), compared AS (
    SELECT _bronze_source_system, ingest_day, coalesce(n, 0) AS row_count,
           CASE WHEN count(*) OVER week = 7 THEN avg(coalesce(n, 0)) OVER week END AS baseline
    FROM calendar LEFT JOIN days USING (_bronze_source_system, ingest_day)
    WINDOW week AS (PARTITION BY _bronze_source_system ORDER BY ingest_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count > 2 * baseline THEN 'spike' WHEN row_count < baseline / 2 THEN 'drop' ELSE 'none' END AS alert
FROM compared
