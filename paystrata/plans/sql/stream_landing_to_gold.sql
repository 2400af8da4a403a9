SELECT category, status, count(*) AS transactions, sum(amount) AS revenue, count(DISTINCT user_id) AS unique_customers
FROM (
    SELECT * FROM ({{landed_payments}})
    WHERE NOT is_rescued AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)
GROUP BY category, status
