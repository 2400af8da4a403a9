WITH loads AS (
    SELECT 1 + (landed_at >= '2025-08-03')::INT + (landed_at >= '2025-08-07')::INT AS load_no, count(*) AS row_count
    FROM ({{landed_objects}})
    WHERE doc IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT field_name AS column_name, 1 + (landed_at >= '2025-08-03')::INT + (landed_at >= '2025-08-07')::INT AS load_no,
           count(kind) AS filled_rows
    FROM ({{landed_keys}})
    WHERE regexp_full_match(field_name, '[a-z][a-z0-9_]*')
    GROUP BY ALL
), every_load AS (
    SELECT *, unnest([1, 2, 3]) AS load_no FROM (SELECT column_name, min(load_no) AS added_in FROM filled GROUP BY ALL)
)
SELECT column_name, load_no, added_in, row_count, coalesce(filled_rows, 0) AS filled_rows
FROM every_load JOIN loads USING (load_no) LEFT JOIN filled USING (column_name, load_no)
