WITH source AS (SELECT * FROM ({{deduplicated_bronze}}) WHERE transaction_id IS NOT NULL)
SELECT category, {{category_measures}} FROM ({{merged_silver}}) GROUP BY category
