WITH results AS (
    SELECT ingest_day, rule, count(*) AS row_count, count(*) FILTER (NOT ok) AS failed_rows,
           {{rounded_pass_rate}} AS pass_rate, avg(ok::INT) >= threshold AS passed
    FROM (SELECT ingest_day, {{rule_outcomes}} FROM (SELECT ingest_day, {{rule_flags}} FROM ({{daily_bronze}})))
    GROUP BY ingest_day, rule, threshold
)
SELECT * EXCLUDE (passes), (count(*) FILTER (NOT passed) OVER (PARTITION BY rule, passes ORDER BY ingest_day))::INT AS miss_streak
FROM (SELECT *, count(*) FILTER (passed) OVER (PARTITION BY rule ORDER BY ingest_day) AS passes FROM results)
