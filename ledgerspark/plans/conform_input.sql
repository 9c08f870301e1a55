-- Posting input stamped with scenario 'A' and ruleset 'ALLOC_2025_V1' where the row has none.
SELECT row_id, activity_type, staff_role, activity_cost, calc_tag, provider_org, pi_org,
    coalesce(scenario_id, 'A') AS scenario_id, coalesce(ruleset_id, 'ALLOC_2025_V1') AS ruleset_id
FROM activity_rows
