WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, _bronze_ingested_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, {{rule_flags}}
    FROM bronze_orders
)
SELECT window_start, rule, count(*) AS row_count, count(*) FILTER (NOT ok) AS failed_rows, avg(ok::INT) AS pass_rate,
       CASE WHEN pass_rate >= threshold THEN 'none' WHEN critical THEN 'critical' ELSE 'warning' END AS alert
FROM (SELECT window_start, {{rule_outcomes}} FROM windowed)
GROUP BY window_start, rule, threshold, critical
