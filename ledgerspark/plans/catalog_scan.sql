-- Rules of ruleset 'ALLOC_2025_V1' and the shared multipliers, as one table.
SELECT 'dist' AS kind, dist_rule_id AS rule_id, scenario_id, row_category, condition_field, condition_op,
    condition_value, posting_line_type_id, NULL AS destination_bucket, priority, rule_seq,
    CAST(NULL AS DOUBLE) AS base_mult, CAST(NULL AS DOUBLE) AS split_mult
FROM dist_rules WHERE ruleset_id = 'ALLOC_2025_V1'
UNION ALL
SELECT 'route', routing_rule_id, scenario_id, NULL, condition_field, condition_op, condition_value,
    posting_line_type_id, destination_bucket, priority, rule_seq, NULL, NULL
FROM routing_rules WHERE ruleset_id = 'ALLOC_2025_V1'
UNION ALL
SELECT 'amount', posting_line_type_id, NULL, NULL, NULL, NULL, NULL, posting_line_type_id, NULL, NULL, NULL,
    base_mult, split_mult
FROM amount_map
