SELECT landed_at, field_name, nullif(json_type(doc, '/' || field_name), 'NULL') AS kind
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM ({{landed_objects}}))
