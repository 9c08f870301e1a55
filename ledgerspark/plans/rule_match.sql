-- Whether each rule's condition passes for each state of the medic flag.
WITH rules AS (
    SELECT 'dist' AS kind, dist_rule_id AS rule_id, condition_field, condition_op, condition_value FROM dist_rules
    UNION ALL
    SELECT 'route', routing_rule_id, condition_field, condition_op, condition_value FROM routing_rules
),
states AS (SELECT * FROM (VALUES (true), (false), (NULL::BOOLEAN)) t(is_medic))
SELECT kind, rule_id, is_medic,
    coalesce(
        condition_field IS NULL OR condition_field = ''
        OR (condition_field = 'is_medic' AND condition_op = '=' AND condition_value IN ('TRUE', 'FALSE')
            AND is_medic IS NOT NULL AND is_medic = (condition_value = 'TRUE')),
        false) AS passes
FROM rules, states
