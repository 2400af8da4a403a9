SELECT rule, {{rounded_pass_rate}} AS pass_rate, threshold, avg(ok::INT) >= threshold AS passed, critical,
       count(*) FILTER (NOT ok) AS failed_rows
FROM (SELECT {{rule_outcomes}} FROM ({{gated_bronze}}))
GROUP BY rule, threshold, critical
