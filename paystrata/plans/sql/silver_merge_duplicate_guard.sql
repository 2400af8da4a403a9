SELECT _bronze_ingested_at, product_id, count(*) AS source_rows,
       count(DISTINCT (product_name, product_category, list_price)) AS versions
FROM bronze_products SEMI JOIN products USING (product_id)
GROUP BY _bronze_ingested_at, product_id
HAVING count(*) > 1
