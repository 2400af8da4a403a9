WITH cells AS (
    SELECT unnest({{field_names}}) AS column_name, unnest({{field_texts}}) AS value FROM bronze_orders WHERE _rescued_data IS NULL
), rules AS (
    SELECT *, column_name IN ('user_id', 'amount') AS is_number,
           list_contains({{field_names}}, column_name) AND CASE check_kind
               WHEN 'not_null' THEN true
               WHEN 'greater_than' THEN is_number AND low_bound IS NOT NULL
               WHEN 'between' THEN is_number AND low_bound + high_bound IS NOT NULL
               WHEN 'one_of' THEN NOT is_number AND allowed_values IS NOT NULL
               WHEN 'length_between' THEN NOT is_number AND low_bound + high_bound IS NOT NULL
               ELSE false END AS is_valid,
           (SELECT count(*) FROM bronze_orders WHERE _rescued_data IS NULL) AS total
    FROM quality_rules
), counted AS (
    SELECT rule_id, rule_name, is_valid, threshold, is_critical, total,
           count(value) FILTER (is_valid AND CASE check_kind
               WHEN 'not_null' THEN true
               WHEN 'greater_than' THEN try_cast(value AS DOUBLE) > low_bound
               WHEN 'between' THEN try_cast(value AS DOUBLE) BETWEEN low_bound AND high_bound
               WHEN 'one_of' THEN list_contains(allowed_values, value)
               WHEN 'length_between' THEN length(value) BETWEEN low_bound AND high_bound END) AS passing
    FROM rules LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT rule_id, rule_name, is_valid, if(total = 0, 1, (passing * 20000 + total) // (2 * total) / 10000) AS pass_rate, threshold,
       if(total = 0, 1, passing / total) >= threshold AS passed, is_critical, total - passing AS failed_rows
FROM counted
