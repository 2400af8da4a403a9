WITH cells AS (
    SELECT is_new, unnest(['currency', 'category', 'payment_method', 'status', 'device', 'merchant_country']) AS column_name,
           unnest([currency, category, payment_method, status, device, merchant_country]) AS value
    FROM (SELECT *, false AS is_new FROM silver_orders UNION ALL BY NAME SELECT *, true AS is_new FROM ({{new_bronze}}))
), counted AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS in_base, count(*) FILTER (is_new) AS in_new
    FROM cells
    GROUP BY column_name, value
), shares AS (
    SELECT *, (in_base + 0.5) / sum(in_base + 0.5) OVER own AS base_share, (in_new + 0.5) / sum(in_new + 0.5) OVER own AS new_share
    FROM counted
    WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, sum(in_base)::BIGINT AS base_rows, sum(in_new)::BIGINT AS new_rows, count(*) AS value_count,
       sum((new_share - base_share) * ln(new_share / base_share)) AS psi, psi > 0.1 AS drifted
FROM shares
GROUP BY column_name
