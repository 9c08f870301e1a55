-- Activities in, matched and lines per stamped ruleset and scenario.
WITH plan AS ({{posting_plan}}),
acts AS (
    SELECT row_id, coalesce(ruleset_id, 'ALLOC_2025_V1') AS ruleset_id, coalesce(scenario_id, 'A') AS scenario_id
    FROM activity_rows
),
matched_ids AS (SELECT DISTINCT row_id FROM plan),
counts AS (
    SELECT ruleset_id, scenario_id, count(*) AS activities,
        count(*) FILTER (WHERE row_id IN (SELECT row_id FROM matched_ids)) AS matched
    FROM acts GROUP BY ALL
),
lines AS (
    SELECT ruleset_id, scenario_id, count(*) AS lines,
        count(*) FILTER (WHERE posting_amount IS NULL) AS null_amount_lines
    FROM plan GROUP BY ALL
)
SELECT c.ruleset_id, c.scenario_id, c.activities, c.matched,
    coalesce(l.lines, 0) AS lines, coalesce(l.null_amount_lines, 0) AS null_amount_lines
FROM counts c LEFT JOIN lines l ON l.ruleset_id IS NOT DISTINCT FROM c.ruleset_id
                                AND l.scenario_id IS NOT DISTINCT FROM c.scenario_id
