-- Lines that a posted plan lacks or has too many of once tag overrides are applied:
-- per activity, the line types of only one of the two plans.
WITH before AS MATERIALIZED ({{posting_plan}}), after AS MATERIALIZED ({{posting_plan_with_overrides}})
SELECT row_id, ruleset_id, scenario_id, posting_line_type_id, destination_bucket, destination_entity,
       'reverse' AS adjustment, -posting_amount AS amount
FROM before WHERE (row_id, posting_line_type_id) NOT IN (SELECT (row_id, posting_line_type_id) FROM after)
UNION ALL
SELECT row_id, ruleset_id, scenario_id, posting_line_type_id, destination_bucket, destination_entity,
       'add', posting_amount
FROM after WHERE (row_id, posting_line_type_id) NOT IN (SELECT (row_id, posting_line_type_id) FROM before)
