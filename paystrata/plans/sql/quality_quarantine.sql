SELECT {{payment_fields}}, _bronze_source_file,
       concat_ws(',',
           if(id_missed AND NOT has_id, 'order_id_not_null', NULL),
           if(positive_missed AND NOT is_positive, 'order_amount_positive', NULL),
           if(range_missed AND NOT is_in_range, 'valid_order_date', NULL)
       ) AS _failed_rules
FROM ({{gated_bronze}})
WHERE _failed_rules != ''
