WITH remaining AS (
    SELECT category, {{category_measures}} FROM silver_orders ANTI JOIN erasure_requests USING (user_id) GROUP BY category
)
SELECT given.category, payments - coalesce(total_transactions, 0) AS erased_transactions, total_revenue,
       coalesce(total_transactions, 0) AS total_transactions, avg_value_by_category, first_order_date, last_order_date,
       coalesce(unique_customers, 0) AS unique_customers
FROM (SELECT category, count(*) AS payments FROM silver_orders GROUP BY category) given
LEFT JOIN remaining ON given.category IS NOT DISTINCT FROM remaining.category
