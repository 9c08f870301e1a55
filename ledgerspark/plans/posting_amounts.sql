-- Each fanned-out line priced from cost, 1.08 and its line type multipliers.
WITH acts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS instance,
        row_id, activity_type, staff_role, activity_cost, calc_tag, provider_org, pi_org,
        coalesce(scenario_id, 'A') AS scenario_id,
        coalesce(ruleset_id, 'ALLOC_2025_V1') AS ruleset_id
    FROM activity_rows
),
ctx AS (
    SELECT
        *,
        CASE
            WHEN activity_type IS NULL THEN NULL
            WHEN contains(lower(regexp_replace(activity_type,
                '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
                THEN 'INVESTIGATION'
            ELSE 'BASELINE'
        END AS row_category_auto,
        nullif(regexp_replace(calc_tag,
            '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS tag,
        regexp_replace(staff_role,
            '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = 'Medical Staff' AS is_medic,
        CASE
            WHEN regexp_full_match(regexp_replace(activity_cost, '[^0-9.]', '', 'g'),
                '[0-9]+[.]?[0-9]*|[.][0-9]+')
                THEN CAST(regexp_replace(activity_cost, '[^0-9.]', '', 'g') AS DOUBLE)
        END AS cost
    FROM acts
),
cat AS (
    SELECT *, coalesce(tag, row_category_auto) AS row_category FROM ctx
),
lines AS (
    SELECT DISTINCT c.instance, d.posting_line_type_id
    FROM cat c
    JOIN dist_rules d
      ON d.ruleset_id = c.ruleset_id
     AND d.scenario_id = c.scenario_id
     AND d.row_category = c.row_category
     AND coalesce(
            d.condition_field IS NULL OR d.condition_field = ''
            OR (d.condition_field = 'is_medic' AND d.condition_op = '='
                AND d.condition_value IN ('TRUE', 'FALSE')
                AND c.is_medic IS NOT NULL
                AND c.is_medic = (d.condition_value = 'TRUE')),
            false)
),
routed AS (
    SELECT l.instance, l.posting_line_type_id, r.destination_bucket,
           row_number() OVER (PARTITION BY l.instance, l.posting_line_type_id
                              ORDER BY r.priority, r.rule_seq) AS rk
    FROM lines l
    JOIN cat c ON c.instance = l.instance
    JOIN routing_rules r
      ON r.ruleset_id = c.ruleset_id
     AND r.scenario_id = c.scenario_id
     AND r.posting_line_type_id = l.posting_line_type_id
     AND coalesce(
            r.condition_field IS NULL OR r.condition_field = ''
            OR (r.condition_field = 'is_medic' AND r.condition_op = '='
                AND r.condition_value IN ('TRUE', 'FALSE')
                AND c.is_medic IS NOT NULL
                AND c.is_medic = (r.condition_value = 'TRUE')),
            false)
)
SELECT c.row_id, l.posting_line_type_id, c.cost, a.base_mult, a.split_mult,
    CAST(c.cost AS DOUBLE) * CAST(1.08 AS DOUBLE) * CAST(a.base_mult AS DOUBLE) * CAST(a.split_mult AS DOUBLE) AS posting_amount
FROM lines l
JOIN cat c ON c.instance = l.instance
LEFT JOIN amount_map a ON a.posting_line_type_id = l.posting_line_type_id
