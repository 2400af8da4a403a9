WITH source AS (
    SELECT order_id, line_no, product_id, order_date, region, quantity, total_amount
    FROM ({{typed_order_lines}})
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_no
        ORDER BY _bronze_ingested_at DESC, product_id DESC, order_date DESC, region DESC, quantity DESC, total_amount DESC
    ) = 1
)
SELECT s.*,
       CASE WHEN (s.product_id, s.order_date, s.region, s.quantity, s.total_amount)
            IS DISTINCT FROM (t.product_id, t.order_date, t.region, t.quantity, t.total_amount)
            THEN 'update' ELSE 'unchanged' END AS action
FROM silver_order_lines t JOIN source s ON s.order_id = t.order_id AND s.line_no = t.line_no
UNION ALL
SELECT *, 'insert' FROM source ANTI JOIN silver_order_lines USING (order_id, line_no)
UNION ALL
SELECT * EXCLUDE (_silver_processed_at), 'kept' FROM silver_order_lines ANTI JOIN source USING (order_id, line_no)
