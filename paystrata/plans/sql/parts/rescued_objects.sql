SELECT *, CASE WHEN json_valid(_rescued_data) AND regexp_matches(_rescued_data, '^\s*\{') THEN _rescued_data END AS doc
FROM bronze_orders
