WITH changes AS (
    SELECT * FROM bronze_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY _bronze_ingested_at DESC, product_name DESC, product_category DESC, list_price DESC
    ) = 1
), lines AS (
    SELECT order_date, region, coalesce(total_amount, 0) AS amount, p.product_category AS old_category,
           if(c.product_id IS NULL, p.product_category, c.product_category) AS new_category,
           (old_category IS DISTINCT FROM new_category)::INT AS moves
    FROM silver_order_lines l
    LEFT JOIN products p ON l.product_id = p.product_id
    LEFT JOIN changes c ON l.product_id = c.product_id
)
SELECT order_date, product_category, region, sum(is_new * moves)::BIGINT AS lines_in,
       sum((1 - is_new) * moves)::BIGINT AS lines_out, sum((1 - is_new) * amount) AS old_revenue, sum(is_new * amount) AS new_revenue
FROM (SELECT *, unnest([old_category, new_category]) AS product_category, unnest([0, 1]) AS is_new FROM lines)
GROUP BY order_date, product_category, region
HAVING sum(moves) > 0
