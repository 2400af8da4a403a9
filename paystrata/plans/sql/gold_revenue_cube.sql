SELECT grouping(order_month, product_category, region)::INT AS total_level, order_month, product_category, region,
       sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units_sold, count(*) AS line_count,
       count(DISTINCT order_id) AS distinct_orders
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM silver_order_lines LEFT JOIN products USING (product_id))
GROUP BY CUBE (order_month, product_category, region)
HAVING count(*) > 0
