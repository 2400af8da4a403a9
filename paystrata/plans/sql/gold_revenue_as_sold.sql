WITH catalog AS (
    SELECT product_id, DATE '0001-01-01' AS since, product_category, list_price FROM products
    UNION ALL
    SELECT product_id, _bronze_ingested_at::DATE AS since, product_category, list_price
    FROM bronze_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id, since
        ORDER BY _bronze_ingested_at DESC, product_name DESC, product_category DESC, list_price DESC
    ) = 1
)
SELECT order_date, product_category, count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue,
       coalesce(sum(quantity * list_price), 0) AS list_value
FROM ({{merged_order_lines}}) lines
ASOF LEFT JOIN catalog ON lines.product_id = catalog.product_id AND coalesce(order_date, DATE '0001-01-01') >= since
GROUP BY order_date, product_category
