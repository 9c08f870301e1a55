-- Distinct line types per activity row from its ruleset, scenario, category and medic flag.
SELECT row_id, ruleset_id, scenario_id, row_category, is_medic, posting_line_type_id
FROM ({{posting_plan}})
