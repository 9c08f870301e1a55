-- Distribution rules as published, flagged for a known ruleset and line type.
SELECT d.*,
    d.ruleset_id IN (SELECT ruleset_id FROM rulesets WHERE ruleset_id IS NOT NULL) AS ruleset_known,
    d.posting_line_type_id IN (
        SELECT posting_line_type_id FROM posting_line_types WHERE posting_line_type_id IS NOT NULL) AS line_type_known
FROM dist_rules d
