-- The stored visit cost table beside a newly built one, where their groups differ.
WITH rows AS (
    SELECT cpms_id, visit_number, study_arm, ict_cost, 0 AS fresh FROM ({{cost_table_upsert}})
    UNION ALL
    SELECT cpms_id, visit_number, study_arm, ict_cost, 1 FROM ({{visit_cost_table}})
),
groups AS (
    SELECT cpms_id, visit_number, study_arm,
           count(*) FILTER (fresh = 0) AS stored_rows, count(*) FILTER (fresh = 1) AS new_rows,
           sum(ict_cost) FILTER (fresh = 0) AS stored_total, sum(ict_cost) FILTER (fresh = 1) AS new_total
    FROM rows GROUP BY ALL
)
SELECT *, CASE WHEN stored_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change
FROM groups
WHERE stored_rows <> new_rows OR (stored_total IS NULL) <> (new_total IS NULL) OR abs(stored_total - new_total) > 0.005
