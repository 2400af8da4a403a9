SELECT order_id::VARCHAR AS order_id, line_no, product_id, order_date, region, quantity, total_amount, _bronze_ingested_at,
       nullif(concat_ws(',',
           if(order_date IS NULL AND date_text IS NOT NULL, 'order_date', NULL),
           if(quantity IS NULL AND quantity_text IS NOT NULL, 'quantity', NULL),
           if(total_amount IS NULL AND amount_text IS NOT NULL, 'total_amount', NULL)
       ), '') AS failed_columns
FROM ({{typed_order_lines}})
