WITH daily AS (
    SELECT product_category, region, order_date, coalesce(sum(total_amount), 0) AS revenue
    FROM silver_order_lines LEFT JOIN products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.product_category, today.region, today.order_date, today.revenue,
       sum(past.revenue) FILTER (today.order_date - past.order_date < 7) AS revenue_7d,
       sum(past.revenue) FILTER (past.order_date >= date_trunc('month', today.order_date)) AS month_to_date,
       coalesce(sum(past.revenue) FILTER (today.order_date - past.order_date = 7), 0) AS week_earlier
FROM daily today
JOIN daily past
    ON today.product_category IS NOT DISTINCT FROM past.product_category AND today.region IS NOT DISTINCT FROM past.region
   AND today.order_date - past.order_date BETWEEN 0 AND 30
GROUP BY 1, 2, 3, 4
