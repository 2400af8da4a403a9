WITH rated AS (
    SELECT category, amount, if(upper(trim(currency, ' ')) = 'USD', 1, (
        SELECT usd_rate FROM exchange_rates rates
        WHERE upper(trim(rates.currency, ' ')) = upper(trim(payments.currency, ' ')) AND usd_rate > 0 AND rate_date <= order_date
        ORDER BY rate_date DESC, rates._bronze_ingested_at DESC, usd_rate DESC LIMIT 1
    )) AS rate
    FROM ({{timed_silver}}) payments
)
SELECT category, sum(amount * rate) AS total_revenue_usd, count(*) AS total_transactions,
       avg(amount * rate) AS avg_value_usd, count(*) FILTER (rate IS NULL) AS unconverted_transactions
FROM rated GROUP BY category
