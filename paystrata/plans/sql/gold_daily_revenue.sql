SELECT order_date, product_category, region, {{revenue_measures}}
FROM silver_order_lines LEFT JOIN products USING (product_id)
GROUP BY ALL
