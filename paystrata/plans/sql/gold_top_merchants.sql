WITH merchants AS (
    SELECT category, currency, merchant, sum(amount::VARCHAR::DECIMAL(16, 2) * 100)::BIGINT AS revenue_cents,
           count(*) AS transactions, count(DISTINCT user_id) AS unique_customers
    FROM silver_orders
    WHERE status = 'approved' AND merchant IS NOT NULL AND amount > 0 AND amount <= 99999
    GROUP BY ALL
)
SELECT category, currency,
       (row_number() OVER (PARTITION BY category, currency ORDER BY revenue_cents DESC, merchant))::INT AS merchant_rank,
       merchant, revenue_cents, transactions, unique_customers,
       revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY category, currency), 0) AS revenue_share
FROM merchants
QUALIFY merchant_rank <= 10
