-- Posted lines of the workbook schedule per visit and destination.
WITH sched AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM ({{reshape_schedule}})
),
activity_rows AS (
    SELECT row_id, activity_type, staff_role, activity_cost,
        CAST(NULL AS VARCHAR) AS calc_tag, CAST(NULL AS VARCHAR) AS provider_org,
        CAST(NULL AS VARCHAR) AS pi_org, CAST(NULL AS VARCHAR) AS scenario_id,
        CAST(NULL AS VARCHAR) AS ruleset_id
    FROM sched
)
SELECT s.workbook_id, s.cpms_id, s.target_sheet, s.visit_number, p.destination_bucket,
       count(DISTINCT row_id) AS activities, count(*) AS lines,
       count(*) FILTER (p.posting_amount IS NULL) AS null_amount_lines, sum(p.posting_amount) AS total_amount
FROM ({{posting_plan}}) p JOIN sched s USING (row_id)
GROUP BY ALL
