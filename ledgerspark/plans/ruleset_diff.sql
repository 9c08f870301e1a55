-- Lines and buckets each (scenario, category, medic state) gets under 'ALLOC_2025_V1'
-- and 'ALLOC_2026_V2', where presence or bucket differs.
WITH states AS (SELECT * FROM (VALUES (true), (false), (NULL::BOOLEAN)) t(is_medic)),
lines AS (
    SELECT DISTINCT d.ruleset_id, d.scenario_id, d.row_category, s.is_medic, d.posting_line_type_id
    FROM dist_rules d, states s
    WHERE d.ruleset_id IN ('ALLOC_2025_V1', 'ALLOC_2026_V2')
      AND coalesce(d.condition_field IS NULL OR d.condition_field = ''
            OR (d.condition_field = 'is_medic' AND d.condition_op = '=' AND d.condition_value IN ('TRUE', 'FALSE')
                AND s.is_medic IS NOT NULL AND s.is_medic = (d.condition_value = 'TRUE')), false)
),
routes AS (
    SELECT ruleset_id, scenario_id, posting_line_type_id, is_medic, destination_bucket FROM (
        SELECT r.*, s.is_medic,
            row_number() OVER (PARTITION BY r.ruleset_id, r.scenario_id, r.posting_line_type_id, s.is_medic
                               ORDER BY r.priority, r.rule_seq) AS rk
        FROM routing_rules r, states s
        WHERE coalesce(r.condition_field IS NULL OR r.condition_field = ''
                OR (r.condition_field = 'is_medic' AND r.condition_op = '=' AND r.condition_value IN ('TRUE', 'FALSE')
                    AND s.is_medic IS NOT NULL AND s.is_medic = (r.condition_value = 'TRUE')), false))
    WHERE rk = 1
),
routed AS (
    SELECT l.*, r.destination_bucket AS bucket
    FROM lines l LEFT JOIN routes r
      ON r.ruleset_id = l.ruleset_id AND r.scenario_id = l.scenario_id
     AND r.posting_line_type_id = l.posting_line_type_id AND r.is_medic IS NOT DISTINCT FROM l.is_medic
),
a AS (SELECT * FROM routed WHERE ruleset_id = 'ALLOC_2025_V1'),
b AS (SELECT * FROM routed WHERE ruleset_id = 'ALLOC_2026_V2')
SELECT coalesce(a.scenario_id, b.scenario_id) AS scenario_id,
    coalesce(a.row_category, b.row_category) AS row_category,
    CASE WHEN a.posting_line_type_id IS NOT NULL THEN a.is_medic ELSE b.is_medic END AS is_medic,
    coalesce(a.posting_line_type_id, b.posting_line_type_id) AS posting_line_type_id,
    a.posting_line_type_id IS NOT NULL AS in_from, b.posting_line_type_id IS NOT NULL AS in_to,
    a.bucket AS bucket_from, b.bucket AS bucket_to
FROM a FULL OUTER JOIN b
  ON a.scenario_id = b.scenario_id AND a.row_category = b.row_category
 AND a.is_medic IS NOT DISTINCT FROM b.is_medic AND a.posting_line_type_id = b.posting_line_type_id
WHERE (a.posting_line_type_id IS NULL) <> (b.posting_line_type_id IS NULL)
   OR a.bucket IS DISTINCT FROM b.bucket
