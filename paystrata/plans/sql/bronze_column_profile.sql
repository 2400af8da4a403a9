WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT unnest({{field_names}}) AS column_name, unnest({{field_texts}}) AS value FROM bronze_orders)
    GROUP BY ALL
    UNION ALL
    SELECT unnest({{field_names}}), NULL, 0
)
SELECT column_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (value IS NULL))::BIGINT AS null_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count,
       (sum(if(trim(value, ' ') = '', n, 0)) FILTER (NOT is_number))::BIGINT AS blank_count,
       (max(length(value)) FILTER (NOT is_number))::INT AS max_length,
       min(try_cast(value AS DOUBLE)) FILTER (is_number) AS min_number,
       max(try_cast(value AS DOUBLE)) FILTER (is_number) AS max_number
FROM (SELECT *, column_name IN ('user_id', 'amount') AS is_number FROM counted)
GROUP BY column_name
