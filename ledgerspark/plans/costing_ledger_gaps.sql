-- Activities of each study's current workbook beside those that gave ledger lines, where they differ.
WITH costed AS MATERIALIZED (
    SELECT cpms_id, workbook_id, activity, regexp_replace(activity_cost, '[^0-9.]', '', 'g') AS digits
    FROM ({{clean_workbooks}}) WHERE cpms_id IS NOT NULL
),
uploaded AS (SELECT workbook_id, min(uploaded_at) AS first_at FROM workbook_uploads GROUP BY ALL),
ranked AS (
    SELECT cpms_id, workbook_id, row_number() OVER (PARTITION BY cpms_id ORDER BY first_at DESC, workbook_id DESC) AS rk
    FROM (SELECT DISTINCT cpms_id, workbook_id FROM costed) JOIN uploaded USING (workbook_id)
),
posted AS (
    SELECT row_id, any_value(study_id) AS study_id, any_value(activity) AS activity,
           any_value(regexp_replace(activity_cost, '[^0-9.]', '', 'g')) AS digits
    FROM activity_rows WHERE row_id IN (SELECT row_id FROM ({{posting_fanout}})) GROUP BY row_id
),
rows AS (
    SELECT cpms_id AS study_id, activity, digits, 1 AS planned FROM costed
    JOIN (SELECT cpms_id, workbook_id FROM ranked WHERE rk = 1) USING (cpms_id, workbook_id)
    UNION ALL
    SELECT study_id, activity, digits, 0 FROM posted
),
priced AS (
    SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN CAST(digits AS DOUBLE) END AS cost FROM rows
),
groups AS (
    SELECT study_id, activity, count(*) FILTER (planned = 1) AS costed, count(*) FILTER (planned = 0) AS posted,
           sum(cost) FILTER (planned = 1) AS costed_cost, sum(cost) FILTER (planned = 0) AS posted_cost
    FROM priced GROUP BY ALL
)
SELECT * FROM groups
WHERE costed <> posted OR (costed_cost IS NULL) <> (posted_cost IS NULL) OR abs(costed_cost - posted_cost) > 0.005
