SELECT {{payment_fields}}, version_no, valid_from, NOT is_current AS changed_since
FROM ({{payment_versions}})
WHERE valid_from <= '2025-07-15'
QUALIFY version_no = max(version_no) OVER (PARTITION BY transaction_id)
