SELECT file_path, route, count(*) AS row_count, count(*) - count(doc) AS unreadable_rows
FROM ({{landed_objects}})
JOIN (
    SELECT file_path, if(min(landed_at) < '2025-08-06', 'batch', 'stream') AS route FROM landing_lines GROUP BY file_path
) USING (file_path)
GROUP BY file_path, route
