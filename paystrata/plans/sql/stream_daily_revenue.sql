SELECT order_date, product_category, region, {{revenue_measures}}, max(_silver_processed_at) AS updated_through
FROM silver_order_lines LEFT JOIN products USING (product_id)
GROUP BY ALL
