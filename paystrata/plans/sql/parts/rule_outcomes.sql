unnest([
    {rule: 'order_id_not_null', threshold: 1.0::DOUBLE, critical: true, ok: has_id},
    {rule: 'order_amount_positive', threshold: 0.99::DOUBLE, critical: false, ok: is_positive},
    {rule: 'valid_order_date', threshold: 0.995::DOUBLE, critical: false, ok: is_in_range}
], recursive := true)
