-- Each uploaded workbook's schedule of a study against the one uploaded before it.
WITH sched AS MATERIALIZED (
    SELECT *, regexp_replace(activity_cost, '[^0-9.]', '', 'g') AS digits
    FROM ({{reshape_schedule}}) WHERE cpms_id IS NOT NULL
),
uploaded AS (SELECT workbook_id, min(uploaded_at) AS first_at FROM workbook_uploads GROUP BY ALL),
chain AS (
    SELECT cpms_id, workbook_id,
           lag(workbook_id) OVER (PARTITION BY cpms_id ORDER BY first_at, workbook_id) AS prev_workbook_id
    FROM (SELECT DISTINCT cpms_id, workbook_id FROM sched) JOIN uploaded USING (workbook_id)
),
groups AS (
    SELECT cpms_id, workbook_id, target_sheet, visit_number, activity, count(*) AS n,
           sum(CASE WHEN regexp_full_match(digits, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN CAST(digits AS DOUBLE) END) AS c
    FROM sched GROUP BY ALL
),
keys AS (
    SELECT DISTINCT k.cpms_id, k.workbook_id, k.prev_workbook_id, g.target_sheet, g.visit_number, g.activity
    FROM chain k JOIN groups g ON g.cpms_id = k.cpms_id AND g.workbook_id IN (k.workbook_id, k.prev_workbook_id)
    WHERE k.prev_workbook_id IS NOT NULL
)
SELECT * FROM (
    SELECT k.*, coalesce(a.n, 0) AS row_count, coalesce(b.n, 0) AS prev_row_count, a.c AS cost, b.c AS prev_cost
    FROM keys k
    LEFT JOIN groups a ON a.cpms_id = k.cpms_id AND a.workbook_id = k.workbook_id AND a.target_sheet = k.target_sheet
        AND a.visit_number = k.visit_number AND a.activity = k.activity
    LEFT JOIN groups b ON b.cpms_id = k.cpms_id AND b.workbook_id = k.prev_workbook_id AND b.target_sheet = k.target_sheet
        AND b.visit_number = k.visit_number AND b.activity = k.activity
)
WHERE row_count <> prev_row_count OR (cost IS NULL) <> (prev_cost IS NULL) OR abs(cost - prev_cost) > 0.005
