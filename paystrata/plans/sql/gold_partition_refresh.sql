SELECT order_date, product_category, region, {{revenue_measures}},
       if(max(max(_silver_processed_at)) OVER (PARTITION BY order_date) >= '2025-06-24', 2, 1) AS build_no
FROM silver_order_lines LEFT JOIN products USING (product_id)
GROUP BY order_date, product_category, region
