-- Distribution rules that can never give a priced, routed line, one row per problem.
WITH states AS (SELECT * FROM (VALUES (true), (false), (NULL::BOOLEAN)) t(is_medic)),
dist AS (
    SELECT d.*, s.is_medic,
        coalesce(d.condition_field IS NULL OR d.condition_field = ''
            OR (d.condition_field = 'is_medic' AND d.condition_op = '=' AND d.condition_value IN ('TRUE', 'FALSE')
                AND s.is_medic IS NOT NULL AND s.is_medic = (d.condition_value = 'TRUE')), false) AS passes
    FROM dist_rules d, states s
),
routes AS (
    SELECT r.*, s.is_medic
    FROM routing_rules r, states s
    WHERE coalesce(r.condition_field IS NULL OR r.condition_field = ''
            OR (r.condition_field = 'is_medic' AND r.condition_op = '=' AND r.condition_value IN ('TRUE', 'FALSE')
                AND s.is_medic IS NOT NULL AND s.is_medic = (r.condition_value = 'TRUE')), false)
)
SELECT dist_rule_id, ruleset_id, scenario_id, posting_line_type_id, 'unknown_line_type' AS problem
FROM dist_rules WHERE posting_line_type_id NOT IN (SELECT posting_line_type_id FROM posting_line_types)
UNION ALL
SELECT dist_rule_id, ruleset_id, scenario_id, posting_line_type_id, 'no_amount'
FROM dist_rules WHERE posting_line_type_id NOT IN (
    SELECT posting_line_type_id FROM amount_map WHERE base_mult IS NOT NULL AND split_mult IS NOT NULL)
UNION ALL
SELECT dist_rule_id, ruleset_id, scenario_id, posting_line_type_id, 'never_matches'
FROM dist GROUP BY ALL HAVING NOT bool_or(passes)
UNION ALL
SELECT DISTINCT d.dist_rule_id, d.ruleset_id, d.scenario_id, d.posting_line_type_id, 'no_route'
FROM dist d
WHERE d.passes AND NOT EXISTS (
    SELECT 1 FROM routes r
    WHERE r.ruleset_id = d.ruleset_id AND r.scenario_id = d.scenario_id
      AND r.posting_line_type_id = d.posting_line_type_id
      AND r.is_medic IS NOT DISTINCT FROM d.is_medic)
