SELECT order_id, line_no, product_id,
       CASE WHEN regexp_full_match(raw.order_date, ' *\d{4}-\d\d-\d\d *') AND trim(raw.order_date) NOT LIKE '0000%'
            THEN try_cast(trim(raw.order_date) AS DATE) END AS order_date,
       region,
       CASE WHEN regexp_full_match(raw.quantity, ' *[+-]?\d+ *') THEN try_cast(trim(raw.quantity) AS INT) END AS quantity,
       CASE WHEN regexp_full_match(raw.total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(trim(raw.total_amount) AS DOUBLE))
            THEN try_cast(trim(raw.total_amount) AS DOUBLE) END AS total_amount,
       _bronze_ingested_at, raw.order_date AS date_text, raw.quantity AS quantity_text, raw.total_amount AS amount_text
FROM bronze_order_lines raw
