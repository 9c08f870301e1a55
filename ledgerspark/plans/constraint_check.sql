-- Primary key, foreign key and not-null violations across the rule catalog tables.
WITH pk AS (
    SELECT 'rulesets' AS t, 'ruleset_id' AS c, ruleset_id AS k FROM rulesets
    UNION ALL SELECT 'posting_line_types', 'posting_line_type_id', posting_line_type_id FROM posting_line_types
    UNION ALL SELECT 'provider_orgs', 'provider_org', provider_org FROM provider_orgs
    UNION ALL SELECT 'dist_rules', 'dist_rule_id', dist_rule_id FROM dist_rules
    UNION ALL SELECT 'amount_map', 'posting_line_type_id', posting_line_type_id FROM amount_map
    UNION ALL SELECT 'routing_rules', 'routing_rule_id', routing_rule_id FROM routing_rules
),
fk AS (
    SELECT 'dist_rules' AS t, 'ruleset_id' AS c, ruleset_id AS k FROM dist_rules
        WHERE ruleset_id IS NOT NULL AND ruleset_id NOT IN (SELECT ruleset_id FROM rulesets WHERE ruleset_id IS NOT NULL)
    UNION ALL SELECT 'routing_rules', 'ruleset_id', ruleset_id FROM routing_rules
        WHERE ruleset_id IS NOT NULL AND ruleset_id NOT IN (SELECT ruleset_id FROM rulesets WHERE ruleset_id IS NOT NULL)
    UNION ALL SELECT 'dist_rules', 'posting_line_type_id', posting_line_type_id FROM dist_rules
        WHERE posting_line_type_id IS NOT NULL AND posting_line_type_id NOT IN (
            SELECT posting_line_type_id FROM posting_line_types WHERE posting_line_type_id IS NOT NULL)
    UNION ALL SELECT 'amount_map', 'posting_line_type_id', posting_line_type_id FROM amount_map
        WHERE posting_line_type_id IS NOT NULL AND posting_line_type_id NOT IN (
            SELECT posting_line_type_id FROM posting_line_types WHERE posting_line_type_id IS NOT NULL)
    UNION ALL SELECT 'routing_rules', 'posting_line_type_id', posting_line_type_id FROM routing_rules
        WHERE posting_line_type_id IS NOT NULL AND posting_line_type_id NOT IN (
            SELECT posting_line_type_id FROM posting_line_types WHERE posting_line_type_id IS NOT NULL)
),
nn AS (
    SELECT 'rulesets' AS t, 'name' AS c, count(*) FILTER (WHERE name IS NULL) AS n FROM rulesets
    UNION ALL SELECT 'rulesets', 'version', count(*) FILTER (WHERE version IS NULL) FROM rulesets
    UNION ALL SELECT 'posting_line_types', 'label', count(*) FILTER (WHERE label IS NULL) FROM posting_line_types
    UNION ALL SELECT 'dist_rules', 'ruleset_id', count(*) FILTER (WHERE ruleset_id IS NULL) FROM dist_rules
    UNION ALL SELECT 'dist_rules', 'scenario_id', count(*) FILTER (WHERE scenario_id IS NULL) FROM dist_rules
    UNION ALL SELECT 'dist_rules', 'row_category', count(*) FILTER (WHERE row_category IS NULL) FROM dist_rules
    UNION ALL SELECT 'dist_rules', 'posting_line_type_id', count(*) FILTER (WHERE posting_line_type_id IS NULL) FROM dist_rules
    UNION ALL SELECT 'dist_rules', 'priority', count(*) FILTER (WHERE priority IS NULL) FROM dist_rules
    UNION ALL SELECT 'amount_map', 'base_mult', count(*) FILTER (WHERE base_mult IS NULL) FROM amount_map
    UNION ALL SELECT 'amount_map', 'split_mult', count(*) FILTER (WHERE split_mult IS NULL) FROM amount_map
    UNION ALL SELECT 'amount_map', 'applies_to_row_category', count(*) FILTER (WHERE applies_to_row_category IS NULL) FROM amount_map
    UNION ALL SELECT 'routing_rules', 'ruleset_id', count(*) FILTER (WHERE ruleset_id IS NULL) FROM routing_rules
    UNION ALL SELECT 'routing_rules', 'scenario_id', count(*) FILTER (WHERE scenario_id IS NULL) FROM routing_rules
    UNION ALL SELECT 'routing_rules', 'posting_line_type_id', count(*) FILTER (WHERE posting_line_type_id IS NULL) FROM routing_rules
    UNION ALL SELECT 'routing_rules', 'destination_bucket', count(*) FILTER (WHERE destination_bucket IS NULL) FROM routing_rules
    UNION ALL SELECT 'routing_rules', 'priority', count(*) FILTER (WHERE priority IS NULL) FROM routing_rules
)
SELECT t AS table_name, c AS column_name, 'duplicate_key' AS violation, k AS key_value, count(*) AS n
FROM pk WHERE k IS NOT NULL GROUP BY t, c, k HAVING count(*) > 1
UNION ALL
SELECT t, c, 'null_key', NULL, count(*) FROM pk WHERE k IS NULL GROUP BY t, c
UNION ALL
SELECT t, c, 'orphan', k, count(*) FROM fk GROUP BY t, c, k
UNION ALL
SELECT t, c, 'null_value', NULL, n FROM nn WHERE n > 0
