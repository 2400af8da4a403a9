SELECT date_trunc('month', event_time)::DATE AS order_month, payment_method, device, currency, count(*) AS transactions,
       count(*) FILTER (state = 'approved') AS approved, count(*) FILTER (state = 'declined') AS declined,
       count(*) FILTER (state = 'pending') AS pending, transactions - approved - declined - pending AS other_status,
       approved / nullif(approved + declined, 0) AS approval_rate,
       coalesce(sum(amount) FILTER (state = 'approved'), 0) AS approved_revenue
FROM (SELECT *, lower(trim(status, ' ')) AS state FROM ({{timed_silver}}))
GROUP BY 1, 2, 3, 4
