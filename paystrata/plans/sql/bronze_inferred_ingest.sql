SELECT field_name AS column_name, if(data_type IN ('struct', 'array'), 'string', data_type) AS data_type,
       (SELECT count(*) FROM ({{landed_objects}})) AS row_count, filled_lines AS filled_rows
FROM ({{inferred_fields}})
WHERE regexp_full_match(field_name, '[A-Za-z][A-Za-z0-9_]*')
QUALIFY row_number() OVER (PARTITION BY lower(field_name) ORDER BY present_lines DESC, field_name) = 1
