WITH RECURSIVE steps(category, rounds, kept, all_rows) AS (
    SELECT category, 0, list(amount), count(*) FROM silver_orders WHERE amount IS NOT NULL GROUP BY category
    UNION ALL
    SELECT category, rounds + 1, list_filter(kept, lambda x: abs(x - mean) <= reach), all_rows
    FROM (SELECT *, list_avg(kept) AS mean, 4 * list_stddev_pop(kept) + 0.005 AS reach FROM steps)
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach
)
SELECT category, rounds, len(kept) AS kept_rows, all_rows - len(kept) AS removed_rows,
       list_avg(kept) AS mean_amount, list_min(kept) AS low_limit, list_max(kept) AS high_limit
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY category)
