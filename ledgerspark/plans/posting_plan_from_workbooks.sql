-- Posting plan of the workbook schedule: schedule rows numbered in (workbook, sheet,
-- row, visit) order, with no tag, organisations, scenario or ruleset of their own.
WITH activity_rows AS (
    SELECT
        row_number() OVER (ORDER BY workbook_id COLLATE "C", sheet_idx, row_idx, visit_number COLLATE "C") AS row_id,
        activity_type, staff_role, activity_cost,
        CAST(NULL AS VARCHAR) AS calc_tag, CAST(NULL AS VARCHAR) AS provider_org,
        CAST(NULL AS VARCHAR) AS pi_org, CAST(NULL AS VARCHAR) AS scenario_id,
        CAST(NULL AS VARCHAR) AS ruleset_id
    FROM ({{reshape_schedule}})
)
SELECT * FROM ({{posting_plan}})
