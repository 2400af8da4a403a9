WITH flagged AS (
    SELECT order_id IS NOT NULL AND line_no IS NOT NULL AND count(*) OVER (PARTITION BY order_id, line_no) = 1 AS is_unique,
           products.product_id IS NOT NULL AS is_known,
           order_id IS NOT NULL
               AND count(*) OVER (PARTITION BY order_id) = count(*) OVER (PARTITION BY order_id, order_date, region) AS agrees,
           coalesce(abs(total_amount) <= abs(quantity::DOUBLE) * list_price + 0.005, false) AS is_within
    FROM silver_order_lines lines LEFT JOIN products ON lines.product_id = products.product_id
), outcomes AS (
    SELECT unnest(['key_unique', 'product_known', 'order_consistent', 'amount_within_list']) AS rule,
           unnest([1.0, 0.99, 0.99, 0.95]::DOUBLE[]) AS threshold, unnest([is_unique, is_known, agrees, is_within]) AS ok
    FROM flagged
)
SELECT rule, {{rounded_pass_rate}} AS pass_rate, threshold, avg(ok::INT) >= threshold AS passed, false AS critical,
       count(*) FILTER (NOT ok) AS failed_rows
FROM outcomes
GROUP BY rule, threshold
