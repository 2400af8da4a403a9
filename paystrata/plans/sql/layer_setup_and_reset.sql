WITH loaded AS (
    SELECT 'bronze' AS layer, count(*) AS n FROM bronze_orders
    UNION ALL SELECT 'silver', count(*) FROM silver_orders
    UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT category FROM silver_orders)
)
SELECT unnest(['loaded', 'reloaded']) AS stage, layer, true AS table_exists, n AS row_count FROM loaded
UNION ALL
SELECT 'reset', layer, layer != 'gold', CASE layer WHEN 'bronze' THEN 0 WHEN 'silver' THEN n END FROM loaded
