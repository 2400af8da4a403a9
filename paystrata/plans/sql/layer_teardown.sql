WITH loaded (layer, entity, row_count) AS (
    SELECT 'bronze', 'orders', count(*) FROM bronze_orders
    UNION ALL SELECT 'bronze', 'order_lines', count(*) FROM bronze_order_lines
    UNION ALL SELECT 'silver', 'orders', count(*) FROM silver_orders
    UNION ALL SELECT 'silver', 'order_lines', count(*) FROM silver_order_lines
)
SELECT stage, layer, entity, layer = 'silver' OR stage = 'refused' AS namespace_exists, namespace_exists AS table_exists,
       if(table_exists, loaded.row_count, NULL) AS row_count
FROM loaded, (VALUES ('refused'), ('dropped'), ('repeated')) stages (stage)
