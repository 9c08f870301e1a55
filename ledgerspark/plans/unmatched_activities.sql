-- Activities with no posting line, with the first reason that holds.
WITH plan_ids AS (SELECT DISTINCT row_id FROM ({{posting_plan}})),
ctx AS (
    SELECT row_id,
        coalesce(ruleset_id, 'ALLOC_2025_V1') AS ruleset_id,
        coalesce(scenario_id, 'A') AS scenario_id,
        coalesce(
            nullif(regexp_replace(calc_tag, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
            CASE
                WHEN activity_type IS NULL THEN NULL
                WHEN contains(lower(regexp_replace(activity_type,
                    '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
                    THEN 'INVESTIGATION'
                ELSE 'BASELINE'
            END) AS row_category,
        regexp_replace(staff_role,
            '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = 'Medical Staff' AS is_medic
    FROM activity_rows
    WHERE row_id NOT IN (SELECT row_id FROM plan_ids)
)
SELECT row_id, ruleset_id, scenario_id, row_category, is_medic,
    CASE
        WHEN row_category IS NULL THEN 'no_category'
        WHEN ruleset_id NOT IN (SELECT ruleset_id FROM dist_rules) THEN 'unknown_ruleset'
        WHEN NOT EXISTS (SELECT 1 FROM dist_rules d WHERE d.ruleset_id = c.ruleset_id AND d.scenario_id = c.scenario_id)
            THEN 'unknown_scenario'
        WHEN NOT EXISTS (SELECT 1 FROM dist_rules d WHERE d.ruleset_id = c.ruleset_id AND d.scenario_id = c.scenario_id
                                                    AND d.row_category = c.row_category)
            THEN 'unknown_category'
        ELSE 'no_condition_passes'
    END AS reason
FROM ctx c
