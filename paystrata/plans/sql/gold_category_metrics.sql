SELECT category, {{category_measures}} FROM silver_orders GROUP BY category
