-- Per posted activity row: its lines, their sum, and the sum over cost times 1.08.
WITH activity_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id) AS _copy FROM main.activity_rows)
    WHERE _copy = 1
),
plan AS ({{posting_plan}}),
costs AS (
    SELECT row_id,
        CASE WHEN regexp_full_match(regexp_replace(activity_cost, '[^0-9.]', '', 'g'), '[0-9]+[.]?[0-9]*|[.][0-9]+')
             THEN CAST(regexp_replace(activity_cost, '[^0-9.]', '', 'g') AS DOUBLE) END AS cost
    FROM activity_rows
)
SELECT p.row_id, any_value(p.row_category) AS row_category, count(*) AS lines,
    any_value(c.cost) * 1.08 AS base,
    CASE WHEN count(p.posting_amount) = count(*) THEN sum(p.posting_amount) END AS posted,
    CASE WHEN any_value(c.cost) * 1.08 <> 0
         THEN (CASE WHEN count(p.posting_amount) = count(*) THEN sum(p.posting_amount) END) / (any_value(c.cost) * 1.08)
    END AS ratio
FROM plan p JOIN costs c USING (row_id)
GROUP BY p.row_id
